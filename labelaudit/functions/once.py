"""Evaluate expensive expressions once per row.

Spark's optimizer merges adjacent projections and, in doing so, copies an
expression into every place that uses it; inside higher-order functions
(``transform``, ``filter``, ``exists``) those copies are evaluated again
for every array element.  For JSON parsing that multiplies the work.
Producing the values from a generator (``inline`` of a one-element array)
keeps them as computed columns that later expressions only read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelaudit.session import checkpointed


def with_columns_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """``df`` plus ``cols``, each evaluated once per row."""
    s = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(s)))


def rank_within(df: DataFrame, group: str, order: list, n_parts: int | None = None,
                name: str = "rank", wide: bool = False) -> DataFrame:
    """``row_number() over (partition by group order by order)`` that stays
    balanced when one group holds a large share of the rows.

    The rows are range-partitioned on (group, order), so a large group is
    spread over several partitions in order; each (partition, group) piece
    is numbered locally and shifted by the sizes of the same group's
    pieces in earlier partitions.  The partitioned rows are stored first:
    range boundaries are sampled, so computing them twice could give two
    different partitionings.
    """
    n = n_parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = checkpointed(df.repartitionByRange(n, F.col(group), *order).withColumn("_pid", F.spark_partition_id()))
    local = r.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order)))
    sizes = r.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    offsets = offsets.withColumnsRenamed({group: "_group", "_pid": "_piece"})
    same = (F.col("_pid") == F.col("_piece")) & F.col(group).eqNullSafe(F.col("_group"))
    return (local.join(offsets, same)
            .withColumn(name, (F.col("_local") + F.col("_off")).cast("bigint" if wide else "int"))
            .drop("_pid", "_local", "_off", "_group", "_piece"))
