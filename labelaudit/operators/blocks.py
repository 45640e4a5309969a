"""Nearest vectors among many, compared block by block.

Vectors are packed, thousands to a row, and every block of queries meets every
block of rows in a cross join.  So each vector is stored once, however many blocks
it is compared with, and nothing but the best found so far leaves a task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.session import written

# Rows of a product held in memory at once, and bytes of packed rows sent to Python together.
STRIP, SENT, SENT_SETTING = 256, 1 << 24, "spark.sql.execution.arrow.maxBytesPerBatch"
# Pairs that are scored together.
SCORED = 1 << 19
# More than single precision can be off in the cosine of two vectors.
UNSURE = 1e-4
# Tasks of a search for each core.
TASKS = 8


def packed(vectors: DataFrame, size: int, job: str) -> DataFrame:
    """``vectors`` (embedding and other columns) written with up to ``size`` of them
    in a row: embeddings as the bytes of a matrix, other columns as arrays."""
    kinds = dict(vectors.dtypes)
    number = "<f4" if kinds["embedding"] == "array<float>" else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            columns = {}
            for name in table.column_names:
                column = pa.concat_arrays(table[name].chunks)
                columns[name] = (pa.array([column.flatten().to_numpy(zero_copy_only=False).astype(number).tobytes()], pa.binary()) if name == "embedding"
                                 else pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column))
            return pa.RecordBatch.from_pydict(columns)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            while len(batch):
                room = size - sum(map(len, held))
                held.append(batch[:room])
                batch = batch[room:]
                if sum(map(len, held)) == size:
                    yield row(held)
                    held = []
        if held:
            yield row(held)

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = ", ".join(f"{c} {'binary' if c == 'embedding' else f'array<{kind}>'}" for c, kind in kinds.items())
    return written(vectors.mapInArrow(pack, schema).select("*", F.monotonically_increasing_id().alias("block"), F.lit(number).alias("number")), job)


def chosen(rows: DataFrame, flag: str, kind: str) -> DataFrame:
    """Of packed ``rows``, those with a true ``flag`` as they were before: response_id,
    embedding (of type ``kind``) and norm."""
    rows.sparkSession.conf.set(SENT_SETTING, SENT)
    number = pa.float32() if kind == "array<float>" else pa.float64()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, norms, flags = (batch.column(name)[i].values for name in ("response_id", "norm", flag))
                raw = np.frombuffer(batch.column("embedding")[i].as_buffer(), batch.column("number")[i].as_py()).reshape(len(ids), -1)
                vectors = raw[flags.to_numpy(zero_copy_only=False)]
                ends = pa.array(np.arange(len(vectors) + 1) * raw.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([ids.filter(flags), pa.ListArray.from_arrays(ends, pa.array(vectors.ravel(), number)), norms.filter(flags)],
                                                 ["response_id", "embedding", "norm"])

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (rows.select("response_id", "embedding", "norm", flag, "number")
            .mapInArrow(choose, f"response_id {dict(rows.dtypes)['response_id'][6:-1]}, embedding {kind}, norm double"))


class Block:
    """The vectors of one packed row."""

    def __init__(self, batch: pa.RecordBatch, row: int, side: str):
        def column(name: str) -> np.ndarray:
            values = batch.column(f"{side}_{name}")[row].values
            return np.array(values.to_pylist()) if pa.types.is_string(values.type) else values.to_numpy(zero_copy_only=False)

        self.ids, self.norms = column("response_id"), column("norm")
        self.left_out = (np.array(batch.column("q_leave_out")[row].values.to_pylist(), object) if side == "q" else None)
        raw = np.frombuffer(batch.column(f"{side}_embedding")[row].as_buffer(), batch.column(f"{side}_number")[row].as_py())
        self.vectors = raw.reshape(len(self.ids), -1)
        self.keys = None  # what a search by signatures notes
        self.unit = (self.vectors / self.norms[:, None]).astype(np.float32)


class Best:
    """The ``k`` nearest rows that each query of a block has met so far."""

    def __init__(self, queries: Block, k: int, digits: int | None):
        self.names, self.k, self.digits, self.keys = queries.ids, k, digits, None
        self.query, self.similarity, self.ids = np.empty(0, int), np.empty(0), None
        self.least = np.full(len(queries.ids), -np.inf)

    def add(self, queries: Block, rows: Block, a: np.ndarray, b: np.ndarray) -> None:
        """Rows ``b`` may be among the nearest of queries ``a``."""
        wanted = queries.left_out[a] != rows.ids[b].astype(object)
        a, b = a[wanted], b[wanted]
        if not len(a):
            return
        # Summed alike for every pair, so that equal vectors have equal similarities.
        exact = np.concatenate([np.einsum("ij,ij->i", queries.vectors[a[s]].astype(float), rows.vectors[b[s]].astype(float))
                                for s in (slice(lo, lo + 16_384) for lo in range(0, len(a), 16_384))]) / (queries.norms[a] * rows.norms[b])
        if self.digits is not None:
            exact = 1 - (1 - exact).round(self.digits)
        chosen = exact >= self.least[a]
        a, b, exact = a[chosen], b[chosen], exact[chosen]
        query, similarity = np.concatenate([self.query, a]), np.concatenate([self.similarity, exact])
        ids = rows.ids[b] if self.ids is None else np.concatenate([self.ids, rows.ids[b]])
        order = np.lexsort((ids, -similarity, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[place < self.k]
        self.query, self.similarity, self.ids = query[kept], similarity[kept], ids[kept]
        last = order[place == self.k - 1]
        self.least[query[last]] = similarity[last]


def all_pairs(queries: Block, rows: Block, best: Best) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that may be among the nearest: all but those surely worse than ``k`` others."""
    n = len(rows.ids)
    for lo in range(0, len(queries.ids), STRIP):
        product = queries.unit[lo:lo + STRIP] @ rows.unit.T
        least = best.least[lo:lo + STRIP]
        if n > best.k + 1 and np.isinf(least).any():  # one more, as the query itself may be among them
            least = np.maximum(least, np.partition(product, n - best.k - 1, axis=1)[:, n - best.k - 1])
        a, b = np.divmod(np.flatnonzero(product >= (least - UNSURE).astype(np.float32)[:, None]), n)
        yield a + lo, b


def nearest(queries: DataFrame, rows: DataFrame, k: int, digits: int | None = None,
            pairs: Callable[[Block, Block, Best], Iterator[tuple[np.ndarray, np.ndarray]]] = all_pairs) -> DataFrame:
    """(query_id, neighbour_id, similarity): for every query the ``k`` rows of
    largest cosine that each task found, ties to the smaller id.

    Both sides are :func:`packed`, with response_id, embedding and norm; queries also
    have leave_out, an id that they must not find.  With ``digits``, distances
    (1 minus the cosine) are rounded before they are compared.  ``pairs`` says which
    vectors of two blocks to compare."""
    spark = rows.sparkSession
    spark.conf.set(SENT_SETTING, SENT)
    name, found = dict(rows.dtypes)["response_id"][6:-1], dict(queries.dtypes)["response_id"][6:-1]
    kinds = [pa.string() if kind == "string" else pa.int64() for kind in (found, name)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Best] = {}
        blocks: dict[str, tuple[int, Block]] = {}
        for batch in batches:
            for i in range(len(batch)):
                for side in "qx":
                    number = batch.column(f"{side}_block")[i].as_py()
                    if side not in blocks or blocks[side][0] != number:
                        blocks[side] = number, Block(batch, i, side)
                (number, q), (_, x) = blocks["q"], blocks["x"]
                held = best.setdefault(number, Best(q, k, digits))
                waiting: list[tuple[np.ndarray, np.ndarray]] = []
                for pair in pairs(q, x, held):
                    waiting.append(pair)
                    if sum(len(a) for a, _ in waiting) > SCORED:
                        held.add(q, x, *map(np.concatenate, zip(*waiting)))
                        waiting = []
                if waiting:
                    held.add(q, x, *map(np.concatenate, zip(*waiting)))
        for held in best.values():
            if held.ids is not None:
                yield pa.RecordBatch.from_arrays([pa.array(held.names[held.query], kinds[0]), pa.array(held.ids, kinds[1]), pa.array(held.similarity)],
                                                 ["query_id", "neighbour_id", "similarity"])

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Every task returns its own best, so a query meets the rows in as few tasks as keep all cores busy.
    rows = rows.coalesce(math.ceil(TASKS * spark.sparkContext.defaultParallelism / max(1, queries.count())))
    sides = [df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns]) for df, side in ((rows, "x"), (queries, "q"))]
    return sides[0].crossJoin(sides[1]).mapInArrow(compare, f"query_id {found}, neighbour_id {name}, similarity double")
