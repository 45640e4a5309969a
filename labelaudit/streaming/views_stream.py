"""Review views read as they arrive, for the working sessions of reviewers.

Views may arrive days late and still join or link sessions, so the stream keeps
what arrived, and sessions follow from all of it.  A batch that is written again
after a failure adds repeated views, which count once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from labelaudit import schemas
from labelaudit.sources.stored import StoredTable
from labelaudit.sources.tables import read_stream


def stream_views(spark: SparkSession, path: str, views: StoredTable, checkpoint: str,
                 processing_time: str | None = None, max_files_per_trigger: int | None = None):
    """Start adding the views at ``path`` (a file or a folder of files) to a stored
    table: what is available now, or on an interval.  Returns the streaming query."""
    stream = read_stream(spark, path, schemas.REVIEW_VIEWS, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(lambda df, _: views.append(df.dropDuplicates(["view_id"])))
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()
