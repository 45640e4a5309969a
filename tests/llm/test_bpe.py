"""Token ids against the tokenizer library itself, and exact round trips."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from labelaudit.llm.bpe import decoded, default_ranks, encode, tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public rank files")
SCHEMA = "doc_id long, text string, ids string"


def texts():
    rng = random.Random(3)
    parts = ["word", " ", "  ", "\n", "\n\n", "\t", "'s", "'re", "é", "日本", "12", " 345", "!?", "\x1c", " ", "😀", "\U00016ea7", "'", "re"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 400))) for _ in range(150)]
    return [None, "", " ", "\n" * 300, "a" * 900, " " * 500 + "x", "<|endoftext|>", *made]


@pytest.mark.parametrize("chunk, overlap", [(65_536, 1_024), (60, 25), (33, 9)])
def test_ids_equal_the_library_and_decode_to_the_text(spark, chunk, overlap):
    rows = dict(enumerate(texts()))
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows.items()], SCHEMA)
    ranks = Path(default_ranks()).read_bytes()
    ids = encode(df, chunk=chunk, overlap=overlap)
    got = ids.withColumn("back", decoded(F.col("ids"), ranks)).collect()
    plain = tokenizer(ranks)
    assert {r["id"]: r["ids"] for r in got} == {i: plain.encode_ordinary(t or "") for i, t in rows.items()}
    assert {r["id"]: bytes(r["back"]).decode() for r in got} == {i: t or "" for i, t in rows.items()}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    long = "one two " * 50
    rows = [(1, long, None), (1, long, None), (None, long, None), (None, None, None)]
    got = encode(spark.createDataFrame(rows, SCHEMA), chunk=100, overlap=20).collect()
    assert len(got) == 4 and len({tuple(r["ids"]) for r in got if r["ids"]}) == 1
    assert encode(spark.createDataFrame([], SCHEMA)).count() == 0
