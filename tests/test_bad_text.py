"""Whole jobs on rows with text that is almost right, made up for these tests."""

import datetime as dt
import math

from labelaudit import schemas
from labelaudit.plans import jobs
from labelaudit.sources.tables import read_table
from tests.oracle import data_dir

TABLES = ("taxonomy", "sentiment_rows", "aspect_comments", "evaluations", "decisions", "label_edits")


def changed_tables(spark, folder, **changed):
    """The small test tables in ``folder``, with some of them replaced."""
    for name in TABLES:
        df = changed.get(name)
        (read_table(spark, data_dir("odd"), name) if df is None else df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_decisions_with_bad_labels_are_quarantined_and_large_scores_do_not_stop_the_job(spark, tmp_path):
    known = jobs.review_detail(spark, data_dir("odd")).select("response_id").first()[0]
    labels = ['{"profane": true} trailing', "{'profane': true}", "{}x", '{"profane": true}',
              '{"overall_sentiment_score": 99999999999}', '{"overall_sentiment_score": "4"}', " null "]
    rows = [(f"d{i}", known, "override", text, 1, dt.datetime(2025, 1, 1)) for i, text in enumerate(labels)]
    d = changed_tables(spark, tmp_path, decisions=spark.createDataFrame(rows, schemas.DECISION_ROWS))
    rejected = {r["decision_id"]: r["reason"] for r in jobs.decision_validation(spark, d).collect()}
    assert rejected == {f"d{i}": "bad_labels" for i in range(3)}
    applied = {r["decision_id"]: r for r in jobs.apply_decisions(spark, d).collect()}
    assert applied["d3"]["human_profane"] is True
    assert applied["d4"]["human_overall_sentiment_score"] is None
    assert applied["d5"]["human_overall_sentiment_score"] == 4
    assert jobs.upsert_evaluations(spark, d).count() >= 1


def test_only_decimal_text_is_an_aspect_value(spark, tmp_path):
    texts = ["nan", "0.5d", "Infinity", " -0.5\t", "1e-1", "0x1", ".5", "null", None]
    values = [None, None, None, -0.5, 0.1, None, 0.5, None, None]
    blank = dict.fromkeys(schemas.ASPECT_COMMENTS.fieldNames())
    rows = [tuple((blank | {"response_id": i, "aspect_service": t}).values()) for i, t in enumerate(texts)]
    d = changed_tables(spark, tmp_path, aspect_comments=spark.createDataFrame(rows, schemas.ASPECT_COMMENTS))
    got = {r["response_id"]: r["value_service"] for r in jobs.aspect_payload(spark, d).collect()}
    assert got == dict(enumerate(values)) and not any(v and math.isnan(v) for v in got.values())


def test_edits_without_names_change_nothing(spark, tmp_path):
    review = jobs.fold_reviews(spark, data_dir("odd")).where("size(category_sentiments) > 1").first()
    actions = ("select_category", "deselect_category", "add_subcategory", "remove_subcategory",
               "set_category_score", "set_subcategory_score")
    rows = [(f"e{i}", review["response_id"], i, a, None, None, 0.5, dt.datetime(2025, 1, 1)) for i, a in enumerate(actions)]
    d = changed_tables(spark, tmp_path, label_edits=spark.createDataFrame(rows, schemas.LABEL_EDITS))
    got = jobs.replay_edits(spark, d).first()
    assert got["category_sentiments"] == review["category_sentiments"] and got["n_edits"] == len(actions)


def test_loads_without_failing_or_without_valid_rows(spark, tmp_path):
    d = data_dir("odd")
    bad = [r["guest_sentiment_score_hash_key"] for r in jobs.source_quarantine(spark, d).collect()]
    src = read_table(spark, d, "sentiment_rows")
    failing = src["guest_sentiment_score_hash_key"].isin(bad)
    clean = changed_tables(spark, tmp_path / "clean", sentiment_rows=src.where(~failing))
    assert jobs.source_quarantine(spark, clean).count() == 0
    assert jobs.ingest_sentiment_rows(spark, clean).count() > 0
    broken = changed_tables(spark, tmp_path / "broken", sentiment_rows=src.where(failing))
    assert jobs.ingest_sentiment_rows(spark, broken).count() == 0
    assert jobs.source_quarantine(spark, broken).count() == len(bad)
