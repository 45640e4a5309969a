"""Byte-level BPE: token ids of whole texts, and back.

Texts of ordinary length are encoded as they are.  A longer text is cut into
overlapping chunks that are pre-tokenised in parallel, each from its own start.
A chunk may begin inside a pre-token, but as soon as it has a boundary in
common with the chunk before, the two agree from there on.  Neighbours are
stitched at the first such boundary of their overlap; the pieces between
stitches are then encoded in parallel and their ids joined in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.batches import pieces, text_table

# How a text is split into pre-tokens, which are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK = 65_536
OVERLAP = 1_024
# A match this close to the end of a chunk may depend on what follows.
MARGIN = 4
RARE = "\U00010000"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def tokenizer(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding whose rank file holds ``ranks`` (base64 token and rank per line)."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encoded(text: Column, ranks: bytes) -> Column:
    """Token ids (array<int>) of a text column; null is read as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(ranks)
        for batch in pieces(batches):
            found = [bpe.encode_to_numpy(x.as_py() or "", disallowed_special=()) for x in batch]
            ends = np.cumsum([0, *map(len, found)])
            values = np.concatenate(found).view(np.int32) if found else np.empty(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    return ids(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes (binary) that token ids stand for; they are UTF-8 only where
    the ids end at a character.  Null is read as empty."""

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(ranks)
        for batch in pieces(batches):
            yield pa.array((bpe.decode_bytes(x.as_py() or []) for x in batch), pa.binary())

    return data(ids)


def stitches(text: str, start: int, stop: int) -> list[int]:
    """Pre-token boundaries of ``text`` in [start, stop), counted from start,
    where it may be cut: not after white space, whose split depends on what
    follows, nor where a rare letter, whose class may differ between Unicode
    versions, can have moved the boundaries since the last white space."""
    found, sure = [], True
    for m in regex.finditer(PATTERN, text):
        sure = (sure or m[0][0].isspace()) and max(m[0]) < RARE
        p = m.end()
        if p >= min(stop, len(text) - MARGIN):
            break
        if p >= start and sure and not text[p - 1].isspace() and text[p] < RARE:
            found.append(p - start)
    return found


def boundaries(window: Column, chunk: int, overlap: int) -> Column:
    """Where a chunk can be stitched to the one before (head) and after (tail)."""

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def found(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array([{"head": stitches(t, 0, overlap), "tail": stitches(t, chunk, chunk + overlap)} for t in texts],
                        pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return found(window)


def encode_long(texts: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """(digest, ids) of distinct long texts (digest, text).  A text without a
    boundary in some overlap (one endless word) is missing from the result."""
    windows = F.transform(F.sequence(F.lit(0), F.expr(f"cast((length(text) - 1) div {chunk} as int)")),
                          lambda k: F.substring("text", k * chunk + 1, F.lit(chunk + overlap)))
    cut = (texts.select("digest", F.posexplode(windows).alias("n", "text")).repartition("digest", "n")
           .withColumn("at", boundaries(F.col("text"), chunk, overlap)))
    order = Window.partitionBy("digest").orderBy("n")
    last = F.lead("n").over(order).isNull()
    stitch = F.array_min(F.array_intersect("at.tail", F.lead("at.head").over(order)))
    pieces = (cut.withColumn("last", last).withColumn("to", F.when(last, F.length("text")).otherwise(stitch + chunk))
              .withColumn("from", F.when(F.col("n") == 0, 0).otherwise(F.lag("to").over(order) - chunk))
              .select("digest", "n", F.expr("substring(text, from + 1, to - from)").alias("piece"))
              .withColumn("ids", encoded(F.col("piece"), ranks)))
    parts = F.array_sort(F.collect_list(F.struct("n", "ids")))
    return (pieces.groupBy("digest").agg(parts.alias("parts"), F.bool_and(F.col("piece").isNotNull()).alias("whole"))
            .where("whole").select("digest", F.flatten(F.col("parts.ids")).alias("ids")))


def encode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(id, ids) for every row of ``docs``: the token ids of its whole text, as
    the tiktoken library gives them without special tokens.  Null and empty
    texts have no ids; repeated rows and missing ids stay as they are."""
    ranks = Path(ranks_path or default_ranks()).read_bytes()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= chunk).select("id", encoded(F.col("text"), ranks).alias("ids"))
    long = rows.where(F.length("text") > chunk).withColumn("digest", F.sha2("text", 256))
    found = encode_long(long.select("digest", "text").dropDuplicates(["digest"]), ranks, chunk, overlap)
    whole = (long.join(found, "digest", "left")
             .withColumn("rest", encoded(F.when(F.col("ids").isNull(), F.col("text")), ranks))
             .select("id", F.coalesce("ids", "rest").alias("ids")))
    return short.unionByName(whole)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded bytes of every document."""
    ids = encode(text_table(spark, tables_dir, "documents"))
    ranks = Path(default_ranks()).read_bytes()
    return ids.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
