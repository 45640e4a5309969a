"""Mixing sources to target weights.

The words of every source form one long stream that is packed into blocks of
fixed length.  Each source has a number of words to give to the mix.  Its draws
fall into output shards at random, so their counts per shard are multinomial;
the n-th draw of a source takes the block that a pseudorandom permutation puts at
that place, with a new permutation each time all blocks have been used.  Draws
and blocks are joined by block number.  Because a source starts over only after
using every block, no document is taken more often than its source is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.batches import text_table
from labelaudit.session import checkpointed

BLOCK = 2_048  # words
SHARD = 1 << 22  # words of an output shard, about
WEIGHTS = (5.0, 2.0, 1.0)
MOST = 3  # times that a source may be used
GROUP = 256  # documents numbered together, about
WORD = re.compile(r"[^ \t-\r]+")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: list[int], weights: list[float], most: float = MOST) -> list[float]:
    """Words that each source gives: its share of all words by weight, but at
    most ``most`` times its size; what is over is shared again by weight."""
    out, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left = sum(sizes) - sum(out[i] for i in range(len(sizes)) if i not in free)
        unit = left / sum(weights[i] for i in free)
        if not (full := {i for i in free if unit * weights[i] > most * sizes[i]}):
            return [unit * weights[i] if i in free else out[i] for i in range(len(sizes))]
        for i in full:
            out[i] = float(most * sizes[i])
        free -= full
    return out


def permuted(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a permutation of range(size), chosen by ``key``, puts ``place``: a
    Feistel network over the next power of four, repeated until it is in range."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), place.astype(np.uint64)
    todo = np.flatnonzero(size > 1)
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def with_start(rows: DataFrame) -> DataFrame:
    """``rows`` (s, id, size, perhaps tie, ...) plus start: the words before a row in the
    stream of its source ``s``.  Streams are summed in three steps over small
    groups, so a source may be of any size."""
    side = math.ceil(math.sqrt(rows.count() / GROUP)) or 1
    drawn = F.xxhash64("id", "size")
    rows = (rows.withColumn("hi", F.pmod(drawn, F.lit(side)))
            .withColumn("lo", F.pmod(F.shiftright(drawn, 20), F.lit(side))))

    def before(of: str, group: list[str], *order) -> Column:
        window = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(of).over(window), F.lit(0))

    small = rows.groupBy("s", "hi", "lo").agg(F.sum("size").alias("words"))
    large = small.groupBy("s", "hi").agg(F.sum("words").alias("words"))
    large = large.select("s", "hi", before("words", ["s"], "hi").alias("start_hi"))
    small = small.select("s", "hi", "lo", before("words", ["s", "hi"], "lo").alias("start_lo")).join(large, ["s", "hi"])
    ties = ["tie"] if "tie" in rows.columns else []
    return (rows.withColumn("start", before("size", ["s", "hi", "lo"], "id", "size", *ties)).join(small, ["s", "hi", "lo"])
            .withColumn("start", F.col("start") + F.col("start_hi") + F.col("start_lo"))
            .drop("hi", "lo", "start_hi", "start_lo"))


def draws(spark: SparkSession, sizes: list[int], wanted: list[int], block: int, shard: int) -> DataFrame:
    """(s, block, shard, place, most): every block that the mix takes from source
    ``s``, once for each time, and how many of its words."""
    shards = max(1, -(-sum(wanted) // shard))
    plans = []
    for s, (size, words) in enumerate(zip(sizes, wanted)):
        if words:
            whole, rest = divmod(words, size)
            n = whole * -(-size // block) + -(-rest // block)
            plans.append((s, size // block, -(-size // block), n, rest % block or block))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                drawn = np.random.default_rng([3, row.s]).multinomial(row.n, np.full(shards, 1 / shards))
                yield pd.DataFrame({"s": row.s, "full": row.full, "blocks": row.blocks, "n": row.n, "last": row.last,
                                    "shard": np.arange(shards), "first": np.cumsum(drawn) - drawn, "drawn": drawn})

    schema = "s int, full long, blocks long, n long, last long"
    # As an Arrow table: rows of Python objects would start more Python workers on every executor, which stay.
    table = pa.table([pa.array(x, pa.int64()) for x in zip(*plans)] or [pa.array([], pa.int64())] * 5, ["s", "full", "blocks", "n", "last"])
    slots = (spark.createDataFrame(table, schema).mapInPandas(counts, schema + ", shard long, first long, drawn long")
             .where("drawn > 0").repartition("s", "shard").withColumn("j", F.explode(F.expr("sequence(first, first + drawn - 1)"))))

    @F.arrow_udf("bigint")
    def shuffled(place: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permuted(*(x.to_numpy(zero_copy_only=False) for x in (place, size, key))))

    # The last block of a source may be short; it keeps its place, so that a started round takes full blocks first.
    place = F.col("j") % F.col("blocks")
    key = F.xxhash64("s", F.floor(F.col("j") / F.col("blocks")))
    number = F.when(place < F.col("full"), shuffled(F.least(place, F.greatest("full", F.lit(1)) - 1), "full", key))
    most = F.when(F.col("j") == F.col("n") - 1, F.col("last")).otherwise(block)
    return slots.select("s", F.coalesce(number, "full").alias("block"), "shard",
                        F.xxhash64("s", "j").alias("place"), most.cast("bigint").alias("most"))


def mix(rows: DataFrame, sizes: list[int], wanted: list[int], block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """The mix, as parts of documents: every row of ``rows`` (with_start) again
    for each part of it that lies in a drawn block, with the part's first and
    last word (from, to; to excluded), its output shard and its place there."""
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    parts = (rows.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
             .withColumn("from", F.greatest(F.col("block") * block - F.col("start"), F.lit(0)))
             .withColumn("to", F.least((F.col("block") + 1) * block - F.col("start"), F.col("size"))))
    taken = parts.join(draws(rows.sparkSession, sizes, wanted, block, shard), ["s", "block"])
    end = F.least("to", F.col("block") * block + F.col("most") - F.col("start"))
    return taken.withColumn("to", end).where(F.col("to") > F.col("from")).drop("block", "most")


def source_plan(docs: DataFrame, weights=WEIGHTS, most: float = MOST) -> tuple[list, list[int], list[float]]:
    """Sources by name (null last), their sizes in words and their targets.
    ``weights`` are dealt to the sources in that order, again and again."""
    found = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = [found[s] for s in names]
    return names, sizes, targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most)


def numbered(source: Column, names: list) -> Column:
    """The number of a row's source in ``names``."""
    known = [x for i, s in enumerate(names) if s is not None for x in (F.lit(s), F.lit(i))]
    return F.coalesce(F.create_map(*known)[source] if known else F.lit(None), F.lit(len(names) - 1)).cast("int")


def mixed_documents(docs: DataFrame, weights=WEIGHTS, block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """The mix itself: ``docs`` (text, source, doc_id and more) with one row for
    each part taken, its words in ``text`` and its output in ``shard`` and
    ``place`` (which replace columns of that name).  Blank and null texts have no
    words and are not in the mix."""
    kept = [c for c in docs.columns if c not in ("shard", "place")]
    own = F.struct(*(c for c in kept if c != "text")).alias("own")
    rows = docs.select(own, F.col("doc_id").alias("id"), "text", "source", word_count(F.col("text")).alias("size"))
    names, sizes, wanted = source_plan(rows.select("source", "size"), weights)

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        out = []
        for text, taken in zip(texts, parts):
            text, taken = text.as_py(), taken.as_py()
            at = np.fromiter((m.start() for m in WORD.finditer(text)), np.int64)
            ends = np.append(at, len(text))
            out.append([text[ends[p["from"]] if p["from"] else 0:ends[p["to"]]] for p in taken])
        return pa.array(out, pa.list_(pa.string()))

    # Parts are decided by sizes alone; then every text is cut once, however many parts it gives.
    rows = with_start(rows.select("own", "id", "text", "size", numbered(F.col("source"), names).alias("s"))
                      .withColumn("tie", F.xxhash64("text")))
    taken = (mix(rows.select("s", "start", "size"), sizes, [math.floor(t + 0.5) for t in wanted], block, shard)
             .groupBy("s", "start").agg(F.collect_list(F.struct("from", "to", "shard", "place")).alias("parts")))
    each = F.explode(F.arrays_zip(cut("text", "parts").alias("text"), F.col("parts").alias("part"))).alias("each")
    found = rows.where("size > 0").join(taken, ["s", "start"]).select("own", each)
    return found.select(*(F.col("each.text") if c == "text" else F.col("own")[c].alias(c) for c in kept),
                        "each.part.shard", "each.part.place")


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = text_table(spark, tables_dir, "documents")
    rows = checkpointed(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")))
    names, sizes, wanted = source_plan(rows)
    rows = checkpointed(with_start(rows.select("id", "size", numbered(F.col("source"), names).alias("s"))))
    taken = (mix(rows, sizes, [math.floor(t + 0.5) for t in wanted]).groupBy("s", "start")
             .agg(F.sum(F.col("to") - F.col("from")).alias("taken")))
    plan = (F.array(*(F.struct(F.lit(n).alias("size"), F.lit(t).alias("target")) for n, t in zip(sizes, wanted)))
            .cast("array<struct<size: bigint, target: double>>"))
    return (rows.join(taken, ["s", "start"], "left").withColumn("source", F.get(plan, F.col("s")))
            .select(F.col("id").alias("doc_id"), "size", F.col("source.size").alias("source_size"), "source.target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken")))
