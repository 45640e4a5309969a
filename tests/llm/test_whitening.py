"""Whitened embeddings against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from labelaudit.llm.whitening import embedding_components, spectrum, squared_length, whitened

SCHEMA = "vec_id long, embedding array<double>, n string, whitened int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 0)
                                  for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [2, 2, 2, 2], [7, 0, 0, 0], [1e9, 1, 1e-3, 0], [4], [0, 0]])
def test_spectrum_of_known_matrices(values):
    q, _ = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values),) * 2))
    a = q * np.array(values, float) @ q.T
    a = (a + a.T) / 2
    e, v = spectrum(a)
    assert np.allclose(e, sorted(values, reverse=True), rtol=0, atol=1e-12 * max(values, default=1))
    assert np.allclose(v.T @ v, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ v, v * e, atol=1e-11 * max(1, *values))


def test_spectrum_is_as_exact_as_a_plain_decomposition():
    x = np.random.default_rng(0).standard_normal((500, 64)) * np.linspace(1, 300, 64)
    a = x.T @ x / 500
    e, v = spectrum(a)
    want, w = np.linalg.eigh(a)
    assert np.allclose(e, want[::-1], rtol=1e-12, atol=1e-12 * want[-1])
    assert np.allclose(np.abs((v[:, :8] * w[:, ::-1][:, :8]).sum(axis=0)), 1, atol=1e-13)


def test_squares_beyond_64_bits():
    x = np.array([[3, -4], [2 ** 50 + 1, -(2 ** 45) - 7]])
    assert squared_length(x) == [25, (2 ** 50 + 1) ** 2 + (2 ** 45 + 7) ** 2]


def test_rows_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    made = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    made[7] = made[8]
    odd = [None, [], [math.nan] * 12, [1.0] * 11 + [math.inf], [None] * 12, [1.0, 2.0], [1e300] * 12]
    got = whitened(frame(spark, [*enumerate(made), *((1000 + i, v) for i, v in enumerate(odd)), (None, made[0])])).collect()
    x = np.floor(1024 * np.vstack([made, made[:1]]).astype(np.float64)) + 100_000
    n, s = len(x), x.sum(axis=0)
    e, v = np.linalg.eigh((x - s / n).T @ (x - s / n) / n)
    want = (x - s / n) @ v[:, ::-1][:, :8] / np.sqrt(e[::-1][:8])
    rows = {r["id"]: r for r in got}
    assert len(got) == n and set(rows) == {*range(300), None}
    have = np.array([rows[i]["whitened"] for i in [*range(300), None]])
    assert np.allclose(have * np.sign(have[0] * want[0]), want, atol=1e-9)
    assert [int(rows[i]["deviation"]) for i in range(300)] == [sum(int(d) ** 2 for d in n * r - s) for r in x[:300]]
    assert np.allclose(rows[0]["explained"], e[::-1][:8] / e.sum())
    assert all(r["n"] == n and r["identity_error"] < 1e-9 for r in got)


def test_tables_without_variance(spark):
    assert whitened(frame(spark, [])).count() == 0
    assert whitened(frame(spark, [(1, None)])).count() == 0
    same = whitened(frame(spark, [(1, [1, 2]), (2, [1, 2])])).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same] == [(2, 0, [])] * 2
    line = whitened(frame(spark, [(1, [1, 2]), (2, [3, 2])])).collect()
    assert sorted(r["whitened"] for r in line) == [[-1.0], [1.0]] and line[0]["explained"] == [1.0]


def test_components_of_the_given_table(spark, sf001):
    rows = embedding_components(spark, sf001)
    n = spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding is not null").count()
    assert rows.count() == 8 * n and rows.agg({"identity_error": "max"}).first()[0] < 1e-4
