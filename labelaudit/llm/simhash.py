"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit position of a 64-bit hash: set when more
than half of the document's shingle hashes have it set.  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked.

Links are found through a pivot distance table: the Hamming distances of a
fingerprint to 32 fixed reference fingerprints are its coordinates.  Two
fingerprints within two bits have a common point among those one bit away from
each, so every distinct fingerprint is listed under its 65 points, by a few of a
point's coordinates: just enough that few others meet there by chance.  Pairs that
meet are discarded if any coordinate of theirs differs by more than the bits
allowed, and only survivors are compared bit by bit.  About 65 fingerprints meet
at a point at most, however many near copies a document has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.batches import pieces, text_table
from labelaudit.llm.graphs import components
from labelaudit.session import checkpointed

SEED = 42


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


REFERENCES = [_signed(xxhash.xxh64_intdigest(f"reference {i}", SEED)) for i in range(32)]
ONE_BIT = [0, *(_signed(1 << i) for i in range(64))]


def simhash(data: bytes | None, words: int) -> int:
    """Signed 64-bit fingerprint of one UTF-8 text."""
    w = data.lower().split() if data else []  # bytes: only A-Z change, only ASCII white space splits
    if not w:
        return 0
    n = max(1, len(w) - words + 1)
    shingles = map(b" ".join, zip(*(w[i:i + n] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    seen = np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", n)
    for i in range(0, n, 65536):
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        seen += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * seen > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """Fingerprint (bigint) over shingles of ``words`` words, repeats counted.
    A shorter text is one shingle; null and blank texts have fingerprint 0."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(batches):
            yield pa.array((simhash(x.as_py(), words) for x in batch.cast(pa.binary())), pa.int64())

    return of(text)


def bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def coordinates_apart(a: Column, b: Column) -> Column:
    """The largest difference of two fingerprints' distances to a reference.  It is
    never more than the number of bits in which they differ."""
    return F.greatest(*(F.abs(bits_apart(a, F.lit(r)) - bits_apart(b, F.lit(r))) for r in REFERENCES))


def coordinates_to_meet(n: int) -> int:
    """How many coordinates keep ``n`` fingerprints from meeting by chance: two
    random points have the same distance to a reference in one of 14 cases."""
    return min(len(REFERENCES), 1 + math.ceil(math.log(max(1, n) * len(ONE_BIT), 14)))


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all rows of ``prints`` (id bigint, print
    bigint; prints distinct) within ``max_bits`` (0 to 2) bits of each other.
    Where many meet, links lead to the smallest id instead of between all."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    around = F.explode(F.transform(F.array(*map(F.lit, ONE_BIT)), lambda bit: F.col("print").bitwiseXOR(bit)))
    coordinates = F.xxhash64(*(bits_apart(F.col("point"), F.lit(r)) for r in REFERENCES[:coordinates_to_meet(prints.count())]))
    # The rows are few and short, but each becomes 65: spread them over all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (prints.repartition(tasks, "id").select("id", "print", around.alias("point"))
           .select(coordinates.alias("at"), F.struct("id", "print").alias("member"))
           .groupBy("at").agg(F.array_sort(F.collect_list("member")).alias("m")).where(F.size("m") > 1))

    def close(x: Column, y: Column) -> Column:
        near = coordinates_apart(x["print"], y["print"]) <= max_bits
        return F.when(near, bits_apart(x["print"], y["print"]) <= max_bits).otherwise(False)

    def pair(x: Column, y: Column) -> Column:
        return F.struct(x["id"].alias("a"), y["id"].alias("b"))

    first = F.col("m")[0]
    star = F.transform(F.expr("slice(m, 2, size(m))"), lambda x: pair(first, x))
    every = F.flatten(F.transform("m", lambda x: F.transform(
        F.filter("m", lambda y: (y["id"] > x["id"]) & close(x, y)), lambda y: pair(x, y))))
    links = F.when(F.forall("m", lambda x: close(first, x)), star).otherwise(every)
    return met.select(F.inline(links)).distinct()


def print_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(print, component) for every distinct fingerprint: the smallest one that
    can be reached over links."""
    classes = prints.select("print", F.col("print").alias("id")).distinct()
    groups = components(near_links(classes, max_bits))
    return (classes.join(groups, F.col("id") == F.col("node"), "left")
            .select("print", F.coalesce("component", "id").alias("component")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """(id, print, component) for every row of ``docs``: its fingerprint and
    the smallest id reachable over links.  Rows with equal fingerprints are
    linked, blank texts included.  Rows without an id take part with their
    fingerprint but cannot name a component (null if no other row does)."""
    prints = checkpointed(docs.select(F.col(id_col).cast("bigint").alias("id"),
                                      fingerprint(F.col(text_col), words).alias("print")))
    classes = prints.groupBy("print").agg(F.min("id").alias("id"))
    groups = components(near_links(classes.where("id is not null"), max_bits))
    known = (classes.join(groups, F.col("id") == F.col("node"), "left")
             .select("print", F.coalesce("component", "id").alias("component")))
    return prints.join(known, "print").select("id", "print", "component")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(text_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
