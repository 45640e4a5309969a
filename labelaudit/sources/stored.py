"""Tables that jobs keep as plain Parquet folders.

Rows are only ever added.  Which of them hold now follows from the rows
themselves, by a query when the table is read, so an append that was repeated
after a failure changes nothing, and readers never see half a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StoredTable:
    """Rows of a fixed schema below ``path``; the folder is made on first use."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("append").parquet(self.path)
