"""The whole pipeline on small documents made up here, odd rows included."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.made_up import text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, unnamed int"


def made():
    rng = random.Random(6)
    rows = [(i, text(rng, lang, 80), lang if i % 4 else None, f"src{i % 3}") for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, rows[3][1], "bb", None), (3, *rows[3][1:]), (201, "mail jane@example.org " + rows[5][1], "bb", "src1")]
    rows += [(202, None, "aa", "src0"), (203, "12 34", "aa", "src0"), (None, "ka lo mi", "aa", "src2"), (204, "", None, None)]
    return [(*r, len(r[1] or ""), "clash", 1) for r in rows]


def test_every_stage_does_its_part(spark):
    docs = spark.createDataFrame(made(), SCHEMA)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "unused")
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        kept.append({(r["doc_id"], r["text"]) for r in docs.collect()})
    ids = [{i for i, _ in rows} for rows in kept]
    assert ids[0] == {*range(120), 200, 201, None}
    assert ids[1] == ids[0] - {200} and len(kept[1]) == docs.sparkSession.createDataFrame(made(), SCHEMA).count() - 6 + 1
    assert any("[EMAIL]" in t for _, t in kept[2]) and not any("@" in t for _, t in kept[2])
    assert ids[3] <= ids[2]


def test_near_copies_go_by_text_whatever_their_ids(spark):
    """Ids that different texts share, and texts without an id, are made up here."""
    rng = random.Random(8)
    a, b, c = (text(rng, lang, 80) for lang in ("aa", "bb", "aa"))
    rows = [(1, a), (2, a.upper()), (2, b), (None, c), (None, c.upper()), (3, b), (1, a)]
    docs = spark.createDataFrame([(i, t, "aa", "src0", len(t), "", 1) for i, t in rows], SCHEMA)
    got = [(r["doc_id"], r["text"].lower()) for r in corpus_pipeline.without_near_copies(spark, docs, "unused").collect()]
    assert sorted(got, key=str) == sorted([(1, a.lower()), (2, b.lower()), (None, c.lower())], key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public rank files")
def test_run_writes_tokens_and_takes_empty_tables(spark, tmp_path):
    for name, rows in (("some", made()), ("none", [])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert bool(got) == bool(rows) and all(r["n_tokens"] == len(r["ids"]) > 0 for r in got)
