"""Keeping the similarity index input in step with the comment table by
reading its change feed as a stream.

Each micro-batch adds its changes to a stored table, one row per changed key.  The
state of a key is its latest change by (version, kind, values); deletes are
changes too, so a late, older insert cannot bring a deleted key back.  Taking the
latest is commutative and idempotent: the result does not depend on how rows fall
into micro-batches, on late rows, or on a batch that is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit import schemas
from labelaudit.functions.text import non_empty
from labelaudit.sources.changefeed import change_rows, latest_state
from labelaudit.sources.stored import StoredTable
from labelaudit.sources.tables import read_stream


class IndexState:
    def __init__(self, spark: SparkSession, root: str):
        self.changes = StoredTable(spark, f"{root.rstrip('/')}/changes", schemas.INDEX_STATE)

    def merge_batch(self, feed_rows: DataFrame) -> None:
        self.changes.append(latest_state(change_rows(feed_rows)))

    def state(self) -> DataFrame:
        """The latest change of every key."""
        return latest_state(self.changes.read())

    def index_rows(self) -> DataFrame:
        """Existing keys with non-empty text: the rows the index holds."""
        return (self.state().where(~F.col("deleted") & non_empty(F.col("question_response")))
                .select("response_id", "question_label", "question_response", F.col("version").alias("last_version")))


def sync_index(spark: SparkSession, feed_path: str, state: IndexState, checkpoint: str,
               processing_time: str | None = None, max_files_per_trigger: int | None = None):
    """Start the sync stream over a change feed (a file or a folder of files):
    ``availableNow`` (process what is new, then stop) without
    ``processing_time``, else a fixed-interval trigger."""
    stream = read_stream(spark, feed_path, schemas.COMMENT_FEED, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(lambda df, _: state.merge_batch(df)).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()
