"""Small Arrow batches, so that Python workers need little memory for long texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from labelaudit.sources.tables import table_path

ROWS = 1_000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Bytes of text that are sent to Python together, and worked on at a time.
SENT, SENT_SETTING = 1 << 24, "spark.sql.execution.arrow.maxBytesPerBatch"
WORKED_ON = 1 << 21


def small_batches(spark: SparkSession) -> None:
    """From here on, the session hands at most ``ROWS`` rows, and about ``SENT``
    bytes, at a time to Python; its defaults suit short rows."""
    if not 0 < int(spark.conf.get(SETTING)) <= ROWS:
        spark.conf.set(SETTING, ROWS)
    spark.conf.set(SENT_SETTING, SENT)


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of long texts, read in small batches."""
    small_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def blocks(sizes: list[int], rows: int, size: int = WORKED_ON) -> Iterator[slice]:
    """Neighbours of together at most ``rows`` rows and ``size``; a larger row is a block of its own."""
    lo = held = 0
    for i, n in enumerate(sizes):
        if i > lo and (i - lo == rows or held + n > size):
            yield slice(lo, i)
            lo, held = i, 0
        held += n
    if lo < len(sizes):
        yield slice(lo, len(sizes))


def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in batches of few rows and bytes; an empty batch stays."""
    for batch in batches:
        if not len(batch):
            yield batch
        known = pa.types.is_string(batch.type) or pa.types.is_binary(batch.type)
        for part in blocks(pc.fill_null(pc.binary_length(batch), 0).to_pylist() if known else [0] * len(batch), ROWS):
            yield batch[part]
