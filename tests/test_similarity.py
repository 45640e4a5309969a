"""Nearest-neighbour search, the LSH approximation, text vectors and the
storing of recommendation sets."""

import datetime as dt
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from labelaudit.operators import blocks as BL
from labelaudit.plans import jobs
from labelaudit.sources.tables import read_table
from tests.oracle import data_dir

AS_OF = "2025-07-01 00:00:00"


def test_many_queries_meet_all_rows_in_one_task(spark):
    """With enough queries to keep all cores busy, each gets its k nearest once,
    not once for every part of the rows; vectors are made up."""
    rows = [(str(i), v.tolist(), float(np.linalg.norm(v)), str(i)) for i, v in enumerate(np.random.default_rng(8).normal(size=(200, 4)))]
    made = spark.createDataFrame(rows, "response_id string, embedding array<double>, norm double, leave_out string").repartition(20)
    queries = BL.packed(made.limit(80), 1, "made_up_queries")
    found = BL.nearest(queries, BL.packed(made.drop("leave_out"), 10, "made_up_rows"), 3)
    assert found.count() == 80 * 3


def test_lsh_recall_and_true_similarities(spark):
    d = data_dir("sf0.01")
    exact = jobs.knn_exact(spark, d).collect()
    approx = jobs.knn_lsh(spark, d).collect()
    ex, ap = {}, {}
    for r in exact:
        ex.setdefault(r["query_id"], set()).add(r["neighbour_id"])
    for r in approx:
        ap.setdefault(r["query_id"], {})[r["neighbour_id"]] = r["similarity"]
        assert r["query_id"] != r["neighbour_id"]
    assert all(len(v) <= 10 for v in ap.values())
    recall = np.mean([len(ex[q] & set(ap.get(q, {}))) / len(ex[q]) for q in ex])
    assert recall >= 0.8
    sims = {(r["query_id"], r["neighbour_id"]): r["similarity"] for r in exact}
    for q, nb in ap.items():
        for n, s in nb.items():
            if (q, n) in sims:
                assert s == pytest.approx(sims[(q, n)], rel=1e-6)


def test_text_vectors_token_counts(spark):
    d = data_dir("odd")
    import regex

    got, want = {}, {}
    for g in jobs.text_vectors(spark, d).collect():
        got.setdefault(g["response_id"], []).append(g["n_tokens"])
        assert len(g["embedding"]) == 128
        n = float(np.linalg.norm(g["embedding"]))
        assert n == pytest.approx(1.0, abs=1e-5) or n == 0.0
    src = read_table(spark, d, "aspect_comments").where("response_id is not null and question_response <> ''")
    for r in src.collect():
        toks = [t for t in regex.split(r"[^\p{L}\p{N}]+", r["question_response"].lower()) if t]
        want.setdefault(str(r["response_id"]), []).append(len(toks))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_recommend_after_correction_keeps_one_active_set(spark):
    d = data_dir("odd")
    table = jobs.recommend_after_correction(spark, d)
    nb = jobs.knn_exact(spark, d, k=5).collect()
    sources = {r["query_id"] for r in nb}
    act = table.where("is_active").collect()
    for s in sources:
        rows_s = [r for r in act if r["source_review_id"] == s]
        assert len({r["recommendation_timestamp"] for r in rows_s}) == 1
        assert {r["recommended_review_id"] for r in rows_s} == {r["neighbour_id"] for r in nb if r["query_id"] == s}
    before = read_table(spark, d, "recommendations")
    assert table.count() == before.count() + len(nb)
    untouched = before.where(~F.col("source_review_id").isin(list(sources)))
    assert untouched.exceptAll(table).count() == 0


def test_snippet_is_200_code_points(spark):
    text = "é" * 199 + "😀" * 3
    df = spark.createDataFrame([(text,)], "t string")
    from labelaudit.functions.text import snippet

    got = df.select(snippet(F.col("t")).alias("s")).first()["s"]
    assert got == text[:200] + "..."
    assert re.fullmatch(r".*\.\.\.", got)
