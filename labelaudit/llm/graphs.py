"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.session import checkpointed


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (two bigint columns), the
    component being the smallest node that can be reached.

    Alternating star contraction: links are moved to each node's smallest
    neighbour until every component is a star around its smallest node.  The
    edge list never grows, no component is gathered in one place, and the
    minimum per node is pre-aggregated, so nodes with very many links are
    harmless.  Edges with a null end and loops are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    stars = checkpointed(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = checkpointed(small.union(least.select("u", "m")).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
