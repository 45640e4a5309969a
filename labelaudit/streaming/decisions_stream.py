"""Reviewer decisions applied as they arrive.

A decision that is delivered again soon after is dropped by the stream's own
state, which forgets it after a while.  Each micro-batch is then handled by
:class:`EvaluationStore` in ``foreachBatch``:

* decisions are checked once and added to the store's log, each with the reason
  why it cannot be applied, if any;
* for the reviews decided in the batch, their rows are recomputed from the
  starting table and *all* their logged decisions, so a late decision still takes
  its place in decided_at order, and one delivered again after the stream forgot
  it counts once; a review that was only skipped keeps its rows;
* the new rows are added with the next version number.  The table is the starting
  table with the newest rows of each review.

Log and rows hold what people decided, so both stay small beside the source.
Progress is kept in the query's checkpoint folder; a restart resumes from the
first batch that was not finished, and applying that batch again changes nothing.
One stream at a time writes to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from labelaudit import schemas
from labelaudit.operators import decisions as DC
from labelaudit.operators import fold as FO
from labelaudit.operators.upsert import upsert_valid
from labelaudit.session import written
from labelaudit.sources.stored import StoredTable
from labelaudit.sources.tables import read_stream

LOGGED = StructType([*schemas.DECISION_ROWS, *StructType().add("reason", StringType()).add("batch", StringType())])
VERSIONED = StructType([*schemas.EVALUATIONS, *StructType().add("version", LongType())])
ID = "survey_response_id"


class EvaluationStore:
    """The evaluation table below ``root``; it starts from the table at
    ``base_path``, which is only read."""

    def __init__(self, spark: SparkSession, root: str, base_path: str):
        self.spark = spark
        self.base_path = base_path
        self.rows = StoredTable(spark, f"{root.rstrip('/')}/evaluations", VERSIONED)
        self.log = StoredTable(spark, f"{root.rstrip('/')}/decision_log", LOGGED)

    def base(self) -> DataFrame:
        return self.spark.read.schema(schemas.EVALUATIONS).parquet(self.base_path)

    def current(self) -> DataFrame:
        """The evaluation table as of now."""
        rows = self.rows.read()
        newest = rows.groupBy(ID).agg(F.max("version").alias("version"))
        kept = self.base().join(newest, ID, "left_anti")
        return kept.unionByName(rows.join(newest, [ID, "version"], "left_semi").drop("version")).select(*schemas.EVALUATION_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Decisions that could not be applied, each once, with the reason."""
        return (self.log.read().where("reason is not null").select("decision_id", "response_id", "reason")
                .dropDuplicates(["decision_id"]))

    def decision_log(self) -> DataFrame:
        """Every valid decision so far, each decision id once."""
        return self.log.read().where("reason is null").drop("reason", "batch").dropDuplicates(["decision_id"])

    def apply_batch(self, decisions: DataFrame, src: DataFrame, as_of=None) -> None:
        """Apply one batch of decisions as delivered; doing so again changes nothing."""
        base, batch = self.base(), uuid.uuid4().hex
        # The reviews named here are folded once, for the checks and for the labels.
        rv = written(FO.fold_reviews(src, DC.named_reviews(decisions)), "decided_reviews")
        checked = DC.with_decision_reason(decisions, src, base, rv=rv)
        self.log.append(checked.withColumnRenamed("_reason", "reason").withColumn("batch", F.lit(batch)))
        decided = (self.log.read().where((F.col("batch") == batch) & F.col("reason").isNull() & (F.col("decision") != "skip"))
                   .select(F.col("response_id").alias(ID)).distinct())
        log = self.decision_log().join(decided.withColumnRenamed(ID, "response_id"), "response_id", "left_semi")
        before = base.join(decided, ID, "left_semi")
        rows = _with_first_times(upsert_valid(before, src, log, as_of, rv=rv), self.rows.read(), before)
        last = self.rows.read().agg(F.max("version")).first()[0] or 0
        self.rows.append(rows.withColumn("version", F.lit(last + 1).cast("long")))


def _with_first_times(rows: DataFrame, earlier: DataFrame, base: DataFrame) -> DataFrame:
    """``rows`` with the ``created_at`` that reviews added by an earlier batch got
    there; rows of the starting table keep theirs anyway."""
    first = earlier.join(base.select(ID), ID, "left_anti").groupBy(ID).agg(F.min("created_at").alias("_first"))
    return rows.join(first, ID, "left").withColumn("created_at", F.coalesce("_first", "created_at")).select(*rows.columns)


def once_delivered(stream: DataFrame, within: str) -> DataFrame:
    """A stream of decisions without those delivered again ``within`` some time.
    Time is that of arrival, so no decision is dropped for being late."""
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", within)
    return arrived.dropDuplicatesWithinWatermark(["decision_id"]).drop("_arrived")


def stream_decisions(spark: SparkSession, decisions_path: str, src: DataFrame,
                     store: EvaluationStore, checkpoint: str, processing_time: str | None = None,
                     max_files_per_trigger: int | None = None, repeats_within: str = "1 day"):
    """Start the decision stream over a table (a file or a folder of files).
    Without ``processing_time`` it processes what is available and stops
    (``availableNow``); with it, it keeps running on that interval.  Returns the
    streaming query."""
    stream = read_stream(spark, decisions_path, schemas.DECISION_ROWS, max_files_per_trigger)

    def batch(df: DataFrame, _: int) -> None:
        decisions = written(df, "arrived_decisions")  # every use of a batch would run the stream's state again
        if not decisions.isEmpty():
            store.apply_batch(decisions, src)

    w = once_delivered(stream, repeats_within).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()
