"""Properties of jobs whose output is not pinned by reference SQL."""

import pytest
from pyspark.sql import functions as F

from labelaudit import schemas
from labelaudit.operators import fold as FO
from labelaudit.operators import sampling as SA
from labelaudit.plans import jobs
from labelaudit.sources.tables import read_table
from tests.oracle import data_dir


def test_approx_reviews_within_ten_percent(spark):
    d = data_dir("sf0.01")
    approx = jobs.total_reviews_approx(spark, d).first()["approx_reviews"]
    exact = jobs.metrics_overview(spark, d).first()["total_reviews"]
    assert abs(approx - exact) <= 0.1 * exact


def test_table_profile_lists_declared_columns(spark):
    d = data_dir("odd")
    rows = jobs.table_profile(spark, d).orderBy("position").collect()
    assert [r["column_name"] for r in rows] == list(schemas.EVALUATION_COLUMNS)
    assert rows[0]["data_type"] == "string" and rows[-1]["data_type"] == "timestamp"
    n = read_table(spark, d, "evaluations").count()
    assert {r["row_count"] for r in rows} == {n}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fold_then_explode_gives_kept_rows(spark, sf):
    src = read_table(spark, data_dir(sf), "sentiment_rows")
    rv = FO.fold_reviews(src)
    back = FO.explode_entries(rv).select(
        "response_id", F.col("entry.category").alias("c"), F.col("entry.subcategory").alias("s"),
        F.col("entry.category_sentiment_score").alias("cs"), F.col("entry.subcategory_sentiment_score").alias("ss"))
    kept = (src.dropDuplicates(["guest_sentiment_score_hash_key"])
            .where(F.col("survey_response_id").isNotNull()
                   & FO.is_kept_row(F.col("comment_category"), F.col("comment_subcategory")))
            .join(rv.select(F.col("response_id").alias("survey_response_id")), "survey_response_id", "left_semi")
            .select(F.col("survey_response_id").alias("response_id"), F.col("comment_category").alias("c"),
                    F.col("comment_subcategory").alias("s"), F.col("category_sentiment_score").alias("cs"),
                    F.col("subcategory_sentiment_score").alias("ss")))
    assert back.exceptAll(kept).count() == 0 and kept.exceptAll(back).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fold_and_rejects_partition_the_reviews(spark, sf):
    d = data_dir(sf)
    src = read_table(spark, d, "sentiment_rows")
    ids = SA.source_ids(src)
    ok = FO.fold_reviews(src).select("response_id")
    bad = FO.rejected_reviews(src).select("response_id")
    assert ok.join(bad, "response_id").count() == 0
    assert ok.unionByName(bad).exceptAll(ids).count() == 0
    assert ids.exceptAll(ok.unionByName(bad)).count() == 0


def test_sample_pages_do_not_overlap_and_repeat(spark):
    d = data_dir("sf0.01")
    src, ev = read_table(spark, d, "sentiment_rows"), read_table(spark, d, "evaluations")
    p1 = {r[0] for r in SA.random_sample(src, ev, 20, 0, 7).collect()}
    p2 = {r[0] for r in SA.random_sample(src, ev, 20, 20, 7).collect()}
    again = {r[0] for r in SA.random_sample(src, ev, 20, 0, 7).collect()}
    other = {r[0] for r in SA.random_sample(src, ev, 20, 0, 8).collect()}
    assert len(p1) == 20 and len(p2) == 20 and not p1 & p2 and p1 == again and p1 != other
    eligible = {r[0] for r in SA.unvalidated_reviews(src, ev).collect()}
    assert p1 <= eligible and p2 <= eligible


def test_store_filter_is_subset_of_page(spark):
    d = data_dir("sf0.01")
    page = {r["response_id"] for r in jobs.dashboard_sample(spark, d).collect()}
    for r in jobs.store_filter_after_page(spark, d).collect():
        assert r["response_id"] in page and r["store_key"] == jobs.DEFAULT_STORE


def test_recommendation_repair_one_active_set(spark):
    rows = jobs.recommendation_repair(spark, data_dir("odd")).collect()
    stamps = {}
    for r in rows:
        if r["is_active"]:
            stamps.setdefault(r["source_review_id"], set()).add(r["recommendation_timestamp"])
    assert all(len(v) == 1 for v in stamps.values())


def test_ingest_writes_each_valid_row_once(spark):
    d = data_dir("odd")
    clean = jobs.ingest_sentiment_rows(spark, d)
    assert clean.columns == list(schemas.SENTIMENT_ROWS.fieldNames())
    assert clean.count() == clean.select("guest_sentiment_score_hash_key").distinct().count()
    q = jobs.source_quarantine(spark, d)
    assert clean.join(q, "guest_sentiment_score_hash_key").count() == 0
    total = read_table(spark, d, "sentiment_rows").select("guest_sentiment_score_hash_key").distinct().count()
    assert clean.count() + q.count() == total


def test_decision_quarantine_is_written(spark):
    q = jobs.decision_validation(spark, data_dir("odd"))
    assert q.count() > 0 and q.columns == ["decision_id", "response_id", "reason"]


@pytest.mark.parametrize("status", ["completed", "recommended", "anything"])
def test_reviews_by_status_other_tabs(spark, status):
    d = data_dir("odd")
    src, ev = read_table(spark, d, "sentiment_rows"), read_table(spark, d, "evaluations")
    rec = read_table(spark, d, "recommendations")
    from labelaudit.operators.evaluation import reviews_by_status

    got = reviews_by_status(src, ev, rec, status)
    assert got.count() == got.select("response_id").distinct().count()
    assert {r["status"] for r in got.collect()} == {status}
    folded = FO.fold_reviews(src).select("response_id")
    if status == "completed":
        assert got.count() == ev.where("survey_response_id is not null").select("survey_response_id").distinct().count()
    else:
        assert got.select("response_id").exceptAll(folded).count() == 0
    if status == "anything":
        assert got.count() == folded.count()
