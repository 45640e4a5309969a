"""Work on embedding tables: near-duplicate vectors and nearest neighbours.

Near duplicates: random hyperplanes give every vector a short bit signature in
several tables; vectors that share a signature in a table are compared by exact
cosine, and links form connected components.  Signature length and number of
tables follow the number of vectors, so buckets keep their size and a pair at
the threshold is missed about once in a thousand, at any scale.

Nearest neighbours: queries and candidates are dealt into blocks, and every
pair of blocks is one matrix product of int8 vectors.  A bound on the
quantisation error rules out nearly all candidates; the rest are scored on the
original vectors, and heaps keep each query's best.  The result is exact.

Vectors that are null, empty, all zero, or hold null or non-finite components
take no part.  Vectors are compared only with others of their own length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.graphs import components
from labelaudit.session import checkpointed
from labelaudit.sources.tables import table_path

BUCKET = 256  # vectors that share a signature by chance, about
MISSED = 0.001  # share of pairs at the threshold that meet in no table
TILE = 4_096  # vectors of one bucket compared in one task
QUERY_BLOCK, CANDIDATE_BLOCK = 4_096, 16_384
STRIP = 256  # rows of a product held in memory at once


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rows_of(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def tables_and_bits(n: int, cosine: float) -> tuple[int, int]:
    """How many tables of how many hyperplanes suit ``n`` vectors."""
    bits = min(62, max(6, round(math.log2(max(1, n) / BUCKET))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return (1 if meet == 1 else math.ceil(math.log(MISSED) / math.log(1 - meet))), bits


def signatures(vector: Column, tables: int, bits: int) -> Column:
    """array<bigint>: for each table, on which side of its planes a vector lies."""

    @F.arrow_udf("array<bigint>")
    def sides(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight, planes = 1 << np.arange(bits, dtype=np.int64), {}
        for batch in batches:
            sizes = batch.value_lengths().to_numpy(zero_copy_only=False)
            out = np.empty((len(batch), tables), np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                x = batch.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, tables * bits))
                out[rows] = ((x @ planes[size] > 0).reshape(len(rows), tables, bits) * weight).sum(axis=2)
            ends = pa.array(np.arange(len(batch) + 1) * tables, pa.int32())
            yield pa.ListArray.from_arrays(ends, pa.array(out.ravel()))

    return sides(vector)


def linked_in(tile: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one tile of a bucket: for every vector with any, the number
    of rows it is linked with and the smallest id it is connected to here.
    Links that an earlier table has as well are left to that table."""
    i, j, table = (int(tile[c].iloc[0]) for c in ("i", "j", "t"))
    tile = tile.sort_values("id", ignore_index=True)
    ids, copies, keys = tile["id"].to_numpy(), tile["copies"].to_numpy(), np.stack(tile["keys"].to_numpy())
    x = matrix(tile["vector"])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    left, right = (np.flatnonzero(tile["part"].to_numpy() == p) for p in (i, j))
    links, root = np.zeros(len(tile), np.int64), np.arange(len(tile))
    ends = []
    for lo in range(0, len(left), STRIP):
        a, b = np.nonzero(x[left[lo:lo + STRIP]] @ x[right].T >= cosine)
        a, b = left[lo:lo + STRIP][a], right[b]
        keep = a < b if i == j else np.ones(len(a), bool)
        for t in range(table):
            keep &= keys[a, t] != keys[b, t]
        a, b = a[keep], b[keep]
        links += np.bincount(a, copies[b], len(tile)).astype(np.int64)
        links += np.bincount(b, copies[a], len(tile)).astype(np.int64)
        # A spanning forest of the strip says as much about connection as all its links.
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            for end in (root[a], root[b]):
                np.minimum.at(root, end, least)
            while (root[root] != root).any():
                root = root[root]
        ends.append(np.union1d(a, b))
    linked = np.unique(np.concatenate(ends)) if ends else np.empty(0, int)
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component) for every row of ``vectors``: how many others
    are linked with it directly (cosine of at least ``cosine``), and the smallest
    id that links lead to, its own included.  Equal vectors are compared once and
    counted as often as they occur; vectors that take no part have no links."""
    rows = rows_of(vectors, id_col, vector_col)
    classes = checkpointed(rows.where(usable(F.col("vector"))).groupBy("vector")
                           .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    tables, bits = tables_and_bits(classes.count(), cosine)
    listed = (classes.withColumn("keys", signatures(F.col("vector"), tables, bits))
              .select("*", F.size("vector").alias("dim"), F.posexplode("keys").alias("t", "key")))
    bucket = ["dim", "t", "key"]
    crowded = (listed.groupBy(bucket).count().where(F.col("count") > TILE)
               .select(*bucket, F.ceil(F.col("count") / TILE).cast("int").alias("parts")))
    part, pair = F.col("part"), F.array_sort(F.array("part", "other"))
    tiles = (listed.join(crowded, bucket, "left").fillna(1, ["parts"])
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(*bucket, "id", "copies", "keys", "vector", part, pair[0].alias("i"), pair[1].alias("j")))
    found = checkpointed(tiles.groupBy(*bucket, "i", "j").applyInPandas(
        lambda tile: linked_in(tile, cosine), "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "root")).withColumnRenamed("node", "id")
    known = (classes.join(links, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    return rows.join(known, "vector", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                     F.coalesce("component", "id").alias("component"))


def quantised(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """int8 values (held as floats, whose products are exact), their scale, the
    length of the error, and the length of the vector plus its error."""
    scale = np.abs(x).max(axis=1) / 127
    q = np.rint(x / scale[:, None])
    error = np.linalg.norm(x - q * scale[:, None], axis=1)
    small = x.shape[1] * 127 ** 2 < 1 << 24
    return q.astype(np.float32 if small else np.float64), scale, error, np.linalg.norm(x, axis=1) + error


def best_in_tile(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows of largest inner product for each query of a block pair."""
    found = []
    if len(queries) and len(rows):
        q_ids, q, ids, x = (queries["id"].to_numpy(), matrix(queries["vector"]), rows["id"].to_numpy(),
                            matrix(rows["vector"]))
        (q8, q_scale, q_error, q_length), (x8, x_scale, x_error, x_length) = quantised(q), quantised(x)
        for lo in range(0, len(q), STRIP):
            s = slice(lo, lo + STRIP)
            product = (q8[s] @ x8.T) * q_scale[s, None] * x_scale
            bound = (q_error[s, None] * x_length + q_length[s, None] * x_error) * (1 + 1e-6)
            product[q_ids[s, None] == ids] = -np.inf
            # No row can be among the best if k others are surely better.
            sure = np.partition(product - bound, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else -np.inf
            near = (product + bound >= np.reshape(sure, (-1, 1))) & (product > -np.inf)
            a, b = np.nonzero(near)
            scores = np.einsum("ij,ij->i", q[s][a], x[b])
            ends = np.searchsorted(a, np.arange(len(q_ids[s]) + 1))
            for n, query in enumerate(q_ids[s].tolist()):
                of = slice(ends[n], ends[n + 1])
                best = heapq.nsmallest(k, zip((-scores[of]).tolist(), ids[b[of]].tolist()))
                found += [(query, i, -score) for score, i in best]
    return pd.DataFrame(found, columns=["query_id", "id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for every row of ``vectors`` where
    ``is_query`` holds, the ``k`` other rows of largest inner product (all, if
    fewer), best first, ties to the smaller id."""
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                           is_query.alias("asks"))
            .where("id is not null").where(usable(F.col("vector"))).withColumn("dim", F.size("vector")))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    q_blocks, x_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n // CANDIDATE_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.select("dim", "id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                          F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))
                .groupBy("dim", "q", "x"))

    tiles = dealt(rows.where("asks"), "q", q_blocks, "x", x_blocks).cogroup(dealt(rows, "x", x_blocks, "q", q_blocks))
    found = tiles.applyInPandas(lambda queries, block: best_in_tile(queries, block, k),
                                "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    found = near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    found = nearest_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
