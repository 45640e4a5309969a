"""Removal of passages that occur more than once, anywhere in a corpus.

Two equal passages (windows of ``length`` bytes) have the same smallest hash
among the short grams in them, so neighbouring windows with one smallest gram are
kept together as a string, and strings are compared only with others of their
gram.  Most grams occur once, and with them all windows around them: those drop
out before any text moves.  Each distinct string goes to the one task that has its
gram; there, strings are dealt into two shards, and the merge of their
Burrows-Wheeler transforms finds the windows that occur again.

A gram that too many distinct strings have (a common line in different
surroundings) is split by longer grams, in the end by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.functions.once import with_columns_once
from labelaudit.llm.batches import text_table
from labelaudit.llm.bwt import repeated_starts
from labelaudit.session import checkpointed, new_run_dir

LENGTH = 200
GRAMS = (0.16, 0.64, 0.96)  # lengths of grams, as shares of a window
CROWD = 1_000  # distinct strings of a gram that are compared in one task
TILE = 4_000  # strings sent to a task together
PACK = 60_000  # bytes merged at a time
BLOCK = 1 << 20  # windows of a text looked at together
SENT = 1 << 23  # bytes of strings passed on together
RANGES = "array<struct<from: int, to: int>>"

_drawn = np.random.default_rng(11)
BYTE = _drawn.integers(0, 1 << 63, 256, np.uint64)
ODD = _drawn.integers(0, 1 << 62, 40, np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from every byte."""
    h, size = BYTE[data], 1
    while size < gram:
        step = min(size, gram - size)  # the second half may overlap the first
        h = h[:-step] * ODD[size.bit_length()] + (h[step:] ^ h[step:] >> np.uint64(29))
        size += step
    return ((h ^ h >> np.uint64(32)) * ODD[0]).view(np.int64)


def sliding(least_or_most, x: np.ndarray, width: int) -> np.ndarray:
    """The extreme value of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        x, size = least_or_most(x[:-step], x[step:]), size + step
    return x


def strings_of(data: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows of a text as runs with one smallest gram: first window, end and the gram's hash."""
    for first, end, least, _ in hashed_strings(data, length, gram):
        yield first, end, least


def hashed_strings(data: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """As :func:`strings_of`, with the hashes of all grams that the windows were chosen by."""
    width = length - gram + 1
    for at in range(0, len(data) - length + 1, BLOCK):
        h = gram_hashes(np.frombuffer(data, np.uint8, min(BLOCK + length - 1, len(data) - at), at), gram)
        least = sliding(np.minimum, h, width)
        cut = np.flatnonzero(least[1:] != least[:-1]) + 1
        start, end = np.append(0, cut), np.append(cut, len(least))
        parts = -(-(end - start) // width)  # only texts with a short period have longer runs
        first = np.repeat(start, parts) + width * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        end = np.minimum(first + width, np.repeat(end, parts))
        yield first + at, end + at, least[first], (h, least)


def listed_grams(data: bytes, length: int, gram: int) -> np.ndarray:
    """The gram of every string of a text, and once more where windows of one string may be equal."""
    out, width = [np.empty(0, np.int64)], length - gram + 1
    edge = np.full(width - 1, np.iinfo(np.int64).min)
    for _, _, grams, (h, least) in hashed_strings(data, length, gram):
        # Such windows have their smallest gram twice, less than a window apart.
        chosen = h[h == sliding(np.maximum, np.concatenate([edge, least, edge]), width)]
        out += [grams, chosen[1:][chosen[1:] == chosen[:-1]]]
    return np.concatenate(out)


def grams_in(data: Column, length: int, gram: int) -> Column:
    """array<bigint>: ``listed_grams`` of every text."""

    @F.arrow_udf("array<bigint>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([listed_grams(x.as_py() or b"", length, gram) for x in batch], pa.list_(pa.int64()))

    return found(data)


def cut_out(rows: DataFrame, length: int, gram: int) -> DataFrame:
    """(gram, digest, id, at, n, data) of every string of ``rows`` (id, data,
    shared) whose gram is in ``shared``: its first window, their number and its bytes."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "digest", "id", "at", "n", "data"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.binary()]
        out, size = [], 0
        for batch in batches:
            for key, data, shared in zip(*(batch.column(i) for i in range(3))):
                key, data, shared = key.as_py(), data.as_py(), shared.values.to_numpy()
                for first, end, least in strings_of(data, length, gram):
                    kept = np.isin(least, shared)
                    for a, b, g in zip(first[kept].tolist(), end[kept].tolist(), least[kept].tolist()):
                        piece = data[a:b + length - 1]
                        digest = xxhash.xxh3_64_intdigest(piece) - (1 << 63)
                        out.append((g, digest, key, a, b - a, piece if gram < length else b""))
                        size += len(piece) + 100
                        if size > SENT:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                            out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return rows.select("id", "data", "shared").mapInArrow(
        strings, "gram long, digest long, id binary, at int, n int, data binary")


def merged_tile(tile: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated windows of each string of a tile, as ranges."""
    tile = tile.sort_values("gram", ignore_index=True)
    data, grams = tile["data"].tolist(), tile["gram"].to_numpy()
    ends = np.append(np.flatnonzero(grams[1:] != grams[:-1]) + 1, len(tile)).tolist()
    ranges, lo, size, before = [], 0, 0, 0
    for end in ends:  # strings of one gram stay together
        group = sum(map(len, data[before:end]))
        if size and size + group > PACK:
            ranges += map(as_ranges, repeated_starts(data[lo:before], length))
            lo, size = before, 0
        size, before = size + group, end
    ranges += map(as_ranges, repeated_starts(data[lo:], length))
    return pd.DataFrame({"gram": grams, "digest": tile["digest"], "again": ranges})


def as_ranges(numbers: np.ndarray) -> list[dict]:
    cut = np.flatnonzero(np.diff(numbers) > 1) + 1
    return [{"from": int(p[0]), "to": int(p[-1]) + 1} for p in np.split(numbers, cut) if len(p)]


def repeated_windows(rows: DataFrame, length: int, grams: list[int]) -> DataFrame:
    """(id, at, again): for texts of ``rows`` (id, data: binary), ranges of windows,
    counted from window ``at``, that also occur elsewhere in any row."""
    gram, session = grams[0], rows.sparkSession
    listed = checkpointed(rows.select("id", grams_in(F.col("data"), length, gram).alias("grams")).where(F.size("grams") > 0))
    shared = listed.select(F.explode("grams").alias("gram")).groupBy("gram").count().where("count > 1").select("gram")
    wanted = (listed.select("id", F.explode(F.array_distinct("grams")).alias("gram")).join(shared, "gram")
              .groupBy("id").agg(F.collect_set("gram").alias("shared")))
    path = new_run_dir(session, "repeats")
    cut_out(rows.join(wanted, "id"), length, gram).write.parquet(path)
    found = session.read.parquet(path)

    key = ["gram", "digest"]
    times = checkpointed(found.groupBy(key).agg(F.count(F.lit(1)).alias("times"), F.first("n").alias("n")))
    # A string that occurs twice is repeated as a whole, but may hold windows of others.
    whole = times.where("times > 1").select(*key, F.array(F.struct(F.lit(0).alias("from"), F.col("n").alias("to"))).alias("again"))
    groups = times.groupBy("gram").agg(F.count(F.lit(1)).alias("strings"), F.min("times").alias("times"))
    compared = checkpointed(groups.where("strings > 1 or times = 1").select("gram", (F.col("strings") > CROWD).alias("crowded"), "strings"))
    again = whole
    if gram < length:
        n, crowded = compared.agg(F.sum(F.when(~F.col("crowded"), F.col("strings"))), F.bool_or("crowded")).first()
        strings = found.join(compared.select("gram", "crowded"), "gram").groupBy(*key, "crowded").agg(F.first("data").alias("data"))
        if crowded:
            strings = checkpointed(strings)
            name = F.concat(*[F.unhex(F.lpad(F.hex(c), 16, "0")) for c in key])
            split = strings.where("crowded").select(*key, name.alias("id"), "data")
            inner = repeated_windows(split.select("id", "data"), length, grams[1:])
            inner = inner.select("id", F.transform("again", lambda r: F.struct(
                (r["from"] + F.col("at")).alias("from"), (r["to"] + F.col("at")).alias("to"))).alias("again"))
            again = again.union(split.select(*key, "id").join(inner, "id").select(*key, "again"))
        tile = F.pmod(F.col("gram"), F.lit(-(-(n or 0) // TILE) or 1))
        again = again.union(strings.where("not crowded").select(*key, "data", tile.alias("tile")).groupBy("tile").applyInPandas(
            lambda t: merged_tile(t, length), f"gram long, digest long, again {RANGES}").where(F.size("again") > 0))
    return found.select(*key, "id", "at").join(again, key).select("id", "at", "again")


def without(data: Column, again: Column, length: int) -> Column:
    """``data`` without the bytes of repeated windows, and the spans taken out."""

    @F.arrow_udf(f"struct<kept: binary, spans: {RANGES}>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            out = []
            for text, parts in zip(texts, found):
                text, spans = text.as_py(), []
                if text is None:
                    out.append({"kept": None, "spans": []})
                    continue
                for a, b in sorted((p["at"] + r["from"], p["at"] + r["to"] + length - 1) for p in parts.as_py() or () for r in p["again"]):
                    if spans and a <= spans[-1]["to"]:
                        spans[-1]["to"] = max(b, spans[-1]["to"])
                    else:
                        spans.append({"from": a, "to": b})
                ends = [0, *(x for s in spans for x in (s["from"], s["to"])), len(text)]
                out.append({"kept": b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])), "spans": spans})
            yield pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))]))

    return cut(data, again)


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, kept, spans) for every row of ``docs``: its text as UTF-8
    without any byte of a passage of ``length`` bytes that also starts anywhere
    else, in this text or another, and the spans taken out (in bytes, end excluded).

    Passages are judged on the texts as they are, not on what is left, and may
    overlap; all copies go.  Null texts are empty, shorter texts stay whole, and
    repeated rows are copies of each other.  ``kept`` is binary, as a passage may
    end within a character.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc"), F.unhex(F.md5(data)).alias("id"), data.alias("data"))
    grams = [round(length * share) for share in GRAMS] + [length]
    found = (repeated_windows(rows.where(F.length("data") >= length).select("id", "data"), length, grams)
             .groupBy("id").agg(F.collect_set(F.struct("at", "again")).alias("again")))
    # Only texts that lose something go to Python.
    cut = with_columns_once(rows.join(found, "id", "left"), {
        "cut": without(F.when(F.col("again").isNotNull(), F.col("data")), F.col("again"), length)})
    return cut.select(F.col("doc").alias("id"), F.length("data").cast("bigint").alias("n_bytes"),
                      F.coalesce("cut.kept", "data").alias("kept"), "cut.spans")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of 200 bytes that occur twice are removed."""
    found = without_repeats(text_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
