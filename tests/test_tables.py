"""Stored tables, table helpers and the command-line runner."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from labelaudit import schemas
from labelaudit.__main__ import job_names, main
from labelaudit.operators import review_view as RV
from labelaudit.sources.tables import read_table, related_table_names, require_columns
from labelaudit.sources.stored import StoredTable
from tests.oracle import data_dir


def test_stored_tables_are_made_once_and_keep_their_schema(spark, tmp_path):
    t = StoredTable(spark, f"{tmp_path}/recs", schemas.RECOMMENDATIONS)
    assert t.read().count() == 0 and t.read().schema == schemas.RECOMMENDATIONS
    rows = read_table(spark, data_dir("odd"), "recommendations")
    t.append(rows.select(*reversed(rows.columns)))
    again = StoredTable(spark, f"{tmp_path}/recs/", schemas.RECOMMENDATIONS)
    assert again.read().exceptAll(rows).count() == 0 and again.read().count() == rows.count()


def test_related_names_and_required_columns(spark):
    assert related_table_names("comments") == {
        "source": "comments", "evaluations": "comments_evaluation",
        "recommendations": "comments_recommendations"}
    df = read_table(spark, data_dir("sf0.01"), "aspect_comments")
    require_columns(df, ["response_id", "question_response"])
    try:
        require_columns(df, ["response_id", "missing_column"])
    except ValueError as e:
        assert "missing_column" in str(e)
    else:
        raise AssertionError("a missing column must fail")


def test_store_first_fills_the_page_from_one_store(spark):
    d = data_dir("sf0.01")
    src, ev = read_table(spark, d, "sentiment_rows"), read_table(spark, d, "evaluations")
    after = RV.store_filter_after_page(src, ev, "S0417", 20, 0, 42).collect()
    first = RV.store_filter_after_page(src, ev, "S0417", 20, 0, 42, store_first=True).collect()
    assert all(r["store_key"] == "S0417" for r in after + first)
    assert len(first) >= len(after) and len(first) <= 20


def test_cli_lists_and_runs_jobs(spark, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "fold_reviews" in listed
    assert main(["status_counts", data_dir("sf0.01"), "--show", "5"]) == 0
    assert "n_reviews" in capsys.readouterr().out


def test_rank_within_matches_row_number_with_a_hot_group(spark):
    """Rows made up for the test: one group holds most rows, with ties."""
    from pyspark.sql import Window

    from labelaudit.functions.once import rank_within

    rows = [("hot", float(i % 37), f"id{i:05d}") for i in range(3000)]
    rows += [(f"g{g}", float(i), f"id{i:05d}") for g in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "grp string, score double, rid string")
    order = [F.col("score").desc(), F.col("rid").asc()]
    got = {(r["grp"], r["rid"]): r["rank"] for r in rank_within(df, "grp", order, n_parts=7).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {(r["grp"], r["rid"]): r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_rank_within_keeps_every_row_of_a_large_table(spark):
    """400,000 rows made up for the test, half of them in one group, with
    another column: far more than are sampled for range boundaries."""
    from pyspark.sql import Window

    from labelaudit.functions.once import rank_within

    df = spark.range(0, 400_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), F.col("id") % 1000)).alias("grp"),
        (F.xxhash64("id") % 1000 / 1000).alias("score"), F.col("id").alias("rid"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    order = [F.col("score").desc(), F.col("rid").asc()]
    want = df.select("grp", "rid", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).alias("rank"))
    got = rank_within(df, "grp", order).select("grp", "rid", "rank")
    assert got.count() == 400_000 and got.exceptAll(want).count() == 0
