"""Jobs that write survive a failure half-way and reruns: retried batches
are no-ops or complete the work, and results do not depend on how input
falls into micro-batches."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from labelaudit import schemas
from labelaudit.operators import fold as FO
from labelaudit.sources import changefeed as CF
from labelaudit.sources.tables import read_table
from labelaudit.streaming.decisions_stream import EvaluationStore, stream_decisions
from labelaudit.streaming.index_sync import IndexState, sync_index
from tests.oracle import data_dir, duck, duck_rows, spark_rows

AS_OF = "2025-07-01 00:00:00"


def _rows_without_times(df):
    return sorted((tuple(v for k, v in r.asDict().items() if k not in ("created_at", "updated_at"))
                   for r in df.collect()), key=str)


def test_index_sync_independent_of_batches_and_reruns(spark):
    """The feed is rewritten here as many small files in reverse version
    order (made up for the test), so late rows arrive after newer ones."""
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="sync-test-")
    feed = read_table(spark, d, "comment_feed")
    ordered = feed.withColumn("_g", F.pmod(F.xxhash64("response_id", "_commit_version", "_change_type"), F.lit(6)))
    for g in range(6):
        part = ordered.where(F.col("_g") == g).drop("_g")
        if g == 5:
            part = part.unionByName(ordered.where(F.col("_g") == 0).drop("_g"))
        part.orderBy(F.col("_commit_version").desc()).coalesce(1).write.parquet(f"{root}/parts/{g}")
    flat = f"{root}/feed"
    os.makedirs(flat)
    for g in reversed(range(6)):
        for f in os.listdir(f"{root}/parts/{g}"):
            if f.endswith(".parquet"):
                os.link(f"{root}/parts/{g}/{f}", f"{flat}/{g}-{f}")
    state = IndexState(spark, f"{root}/index")
    q = sync_index(spark, flat, state, f"{root}/checkpoint", max_files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= 6
    want = duck_rows(duck(d), CF.INDEX_SYNC_SQL)
    assert spark_rows(state.index_rows()) == want
    again = sync_index(spark, flat, state, f"{root}/checkpoint")
    again.awaitTermination()
    assert spark_rows(state.index_rows()) == want


def test_later_batches_keep_first_times_and_skips_change_nothing(spark, tmp_path):
    d, src = data_dir("odd"), read_table(spark, data_dir("odd"), "sentiment_rows")
    ev = read_table(spark, d, "evaluations")
    new = (FO.fold_reviews(src).join(ev, F.col("response_id") == F.col("survey_response_id"), "left_anti")
           .select("response_id").first()[0])

    def decide(i, decision, labels=None):
        return spark.createDataFrame([(f"made-up-{i}", new, decision, labels, 0, dt.datetime(2025, 1, 1 + i))],
                                     schemas.DECISION_ROWS)

    store = EvaluationStore(spark, f"{tmp_path}/store", f"{d}/evaluations.parquet")
    own = F.col("survey_response_id") == new
    store.apply_batch(decide(0, "accept"), src, "2025-02-01 00:00:00")
    first = store.current().where(own).first()
    store.apply_batch(decide(1, "skip"), src, "2025-02-02 00:00:00")
    assert store.current().where(own).first() == first
    store.apply_batch(decide(2, "override", '{"profane": true}'), src, "2025-02-03 00:00:00")
    last = store.current().where(own).first()
    assert last["created_at"] == first["created_at"] and last["updated_at"] > first["updated_at"]
    assert last["human_eval_profane"] is True and store.current().count() == ev.count() + 1
