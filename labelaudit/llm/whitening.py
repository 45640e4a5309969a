"""Whitening of embeddings by a spectral divide and conquer.

Vectors become whole numbers on a fixed grid, so sums over any number of rows
are exact.  Their covariance is split by polar decompositions: the polar factor
of the covariance less a shift is +1 on the directions that vary more than the
shift and -1 on the others, which gives a projector onto either subspace.  Both
halves are split again until single directions are left, the components.  Polar
factors come from the dynamically weighted Halley iteration in its QR form.

Only matrices of dimension by dimension reach Spark's driver, whatever the number
of rows; the components travel back with the tasks, and every row is projected
where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.session import checkpointed
from labelaudit.sources.tables import table_path

GRID, OFFSET = 1_024, 100_000
LARGEST = 2.0 ** 40  # size of an entry that still lies on the grid
TOP = 8
STEP = 4_096  # rows of a matrix product
EPS = np.finfo(np.float64).eps


def polar(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix."""
    x, eye = a / np.linalg.norm(a), np.eye(len(a))
    low = EPS  # no singular value that matters is smaller
    for _ in range(60):
        root = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        wa = np.sqrt(1 + root) + np.sqrt(max(0.0, 8 - 4 * root + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + root)))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        new = (new + new.T) / 2
        low = min(1.0, low * (wa + wb * low ** 2) / (1 + wc * low ** 2))
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-14 * len(a) and 1 - low < 1e-8:
            break
    return x


def halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the invariant subspaces of ``a`` above and below a shift."""
    n, eye = len(a), np.eye(len(a))
    rng = np.random.default_rng(n)
    values = np.diag(a)
    spread = np.linalg.norm(a - values.mean() * eye)
    for attempt in range(50):
        # Eigenvalues lie on both sides of the mean of the diagonal; a shift that hits one is moved on.
        shift = values.mean() + (rng.uniform(-1, 1) * spread / n if attempt else 0.0)
        u = polar(a - shift * eye)
        rank = round((np.trace(u) + n) / 2)
        if 0 < rank < n and np.linalg.norm(u @ u - eye) < 1e-10 * n:
            break
    else:
        raise ArithmeticError("no shift splits the covariance")
    bases = []
    for projector, size in (((eye + u) / 2, rank), ((eye - u) / 2, n - rank)):
        q = rng.standard_normal((n, size))
        for _ in range(3):
            q, _ = np.linalg.qr(projector @ q)
        bases.append(q)
    return bases[0], bases[1]


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix."""
    size = np.linalg.norm(a)

    def split(v: np.ndarray) -> np.ndarray:
        inner = v.T @ a @ v
        inner = (inner + inner.T) / 2
        # Also where all eigenvalues are equal: any basis will do.
        if len(inner) == 1 or np.linalg.norm(inner - np.diag(np.diag(inner))) <= 4 * EPS * size:
            return v
        return np.hstack([split(v @ half) for half in halves(inner)])

    v = split(np.eye(len(a))) if len(a) else np.eye(0)
    values = np.einsum("ij,ij->j", v, a @ v)
    order = np.argsort(-values, kind="stable")
    return values[order], v[:, order]


def on_grid(batch: pa.Array, dim: int) -> np.ndarray:
    """Vectors of ``dim`` entries as rows of whole numbers."""
    c = batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), dim)
    return np.floor(GRID * c).astype(np.int64) + OFFSET


def squared_length(x: np.ndarray) -> list[int]:
    """Exact sum of squares of every row of whole numbers, however large."""
    high, low = x >> 31, x & ((1 << 31) - 1)
    parts = [(high * high, 62), (high * low, 32), (low * low, 0)]
    return [sum(row) for row in zip(*([int(v) << by for v in part.astype(object).sum(axis=1)] for part, by in parts))]


def usable_entries(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)), F.lit(False))


class Whitening:
    """The fit: number of rows, sums, eigenvalues and components, and their total variance."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray, total: float):
        self.n, self.sums, self.values, self.vectors, self.total = n, sums, values, vectors, total


def summed(rows: DataFrame, dim: int, of) -> np.ndarray:
    """Sum over all vectors of what ``of`` makes of a block of them: for each
    dimension an array of ``dim`` numbers or fewer, summed in the cluster."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = of(on_grid(batch.column(0).slice(at, STEP), dim))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                                              pa.array(total.ravel())], ["i", "j", "v"])

    kind = of(np.zeros((0, dim), np.int64))
    found = (rows.select("vector").mapInArrow(blocks, f"i int, j int, v {'long' if kind.dtype == np.int64 else 'double'}")
             .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    kind[found["i"], found["j"]] = found["v"]
    return kind


def fit(rows: DataFrame, dim: int, n: int) -> Whitening:
    """Components of ``n`` rows (vector of ``dim`` entries)."""
    sums = summed(rows, dim, lambda x: x.sum(axis=0)[:, None])[:, 0]
    # Centred on the whole number next to the mean, so that products are exact, then on the mean itself.
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    rest = np.array([(int(s) - n * int(c)) / n for s, c in zip(sums, centre)])

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(np.float64)
        return y.T @ y

    covariance = summed(rows, dim, products) / n - np.outer(rest, rest)
    values, vectors = spectrum((covariance + covariance.T) / 2)
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))


def whitened(vectors: DataFrame, top: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) for every row of
    ``vectors`` that takes part.

    ``whitened`` holds the row's coordinates along the ``top`` components, each of
    unit variance, and ``explained`` the components' shares of all variance.
    ``deviation`` (decimal) is the row's exact squared distance from the mean,
    times n squared.  ``identity_error`` is how far the covariance of all
    ``whitened`` is from the identity, at most.

    Vectors that are null, empty, or hold null, non-finite or larger entries than
    2^40 take no part.  Nor do vectors of another length than the most common one
    (ties: the longer).  Repeated rows and rows without an id count like others.
    Directions without variance are no components, so equal rows have none.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(usable_entries(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    dim, n = length or (1, 0)
    rows = rows.where(F.size("vector") == dim)
    model = fit(rows, dim, n) if n else Whitening(0, np.zeros(dim, np.int64), np.zeros(dim), np.eye(dim), 0.0)
    kept = min(top, int((model.values > dim * EPS * max(model.total, 0.0)).sum()))
    mean = np.array([int(s) / n for s in model.sums]) if n else np.zeros(dim)
    project = model.vectors[:, :kept] / np.sqrt(model.values[:kept])

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = on_grid(batch, dim)
            ends = pa.array(np.arange(len(x) + 1) * kept, pa.int32())
            far = pa.array(squared_length(n * x - model.sums), pa.decimal128(38, 0))
            near = pa.ListArray.from_arrays(ends, pa.array(((x - mean) @ project).ravel()))
            yield pa.StructArray.from_arrays([far, near], ["deviation", "whitened"])

    found = checkpointed(rows.select("id", project_rows("vector").alias("p")).select("id", "p.deviation", "p.whitened"))
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    w = F.col("whitened")
    error = (F.greatest(*[F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i, j in pairs], F.lit(0.0), F.lit(0.0))
             if pairs else F.max(F.lit(0.0)))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.values[:kept]]).cast("array<double>")
    return found.select("id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"),
                        F.lit(found.agg(error).first()[0]).cast("double").alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinate along each of the eight main components."""
    found = whitened(spark.read.parquet(table_path(tables_dir, "embeddings")))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select(F.col("id").alias("vec_id"), "n", F.col("deviation").cast("bigint").alias("deviation"),
                        "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
