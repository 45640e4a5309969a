"""Near-duplicate groups and nearest neighbours against brute force."""

import math

import numpy as np
import pytest

from labelaudit.llm import vectors
from labelaudit.llm.vectors import near_duplicate_vectors, nearest_vectors
from pyspark.sql import functions as F
from tests.llm.test_simhash import plain_components

SCHEMA = "vec_id long, embedding array<float>, keys string"


def made(n=400, dim=12, seed=1):
    """Clusters of near copies, exact copies, scaled copies, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 8, dim))
    x = (centres[rng.integers(0, len(centres), n)] + 0.12 * rng.standard_normal((n, dim))).astype(np.float32)
    x[50:90] = x[3]
    x[90] = x[3] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * dim, [math.nan] * dim, [1.0] * (dim - 1) + [math.inf], [1.0, 2.0], [None] * dim]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


def valid(v):
    return bool(v) and None not in v and all(map(math.isfinite, v)) and any(v)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("tile", [4_096, 30])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rows = made()
    x = {i: np.array(v, np.float64) / np.linalg.norm(v) for i, v in rows if valid(v)}
    linked = lambda a, b: a in x and b in x and len(x[a]) == len(x[b]) and x[a] @ x[b] >= 0.95
    ids = [i for i, _ in rows]
    got = {r["id"]: r for r in near_duplicate_vectors(frame(spark, rows)).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == {a: sum(a != b and linked(a, b) for b in ids) for a in ids}
    assert {i: r["component"] for i, r in got.items()} == plain_components(ids, linked)


@pytest.mark.parametrize("blocks", [(4_096, 16_384), (7, 50)])
def test_neighbours_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vectors, "CANDIDATE_BLOCK", blocks[1])
    rows = made()
    x = {i: np.array(v, np.float64) for i, v in rows if valid(v)}
    want = {}
    for q in (i for i in x if i % 20 == 0):
        best = sorted((-np.einsum("ij,ij->i", x[q][None], x[i][None])[0], i)
                      for i in x if i != q and len(x[i]) == len(x[q]))[:20]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    got = nearest_vectors(frame(spark, rows), F.col("vec_id") % 20 == 0).collect()
    assert {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in got} == want


def test_few_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0]), (3, [0.5, 0.5]), (3, [0.5, 0.5])]
    got = nearest_vectors(frame(spark, rows), F.col("vec_id") % 20 == 0).collect()
    assert [(r["rank"], r["id"]) for r in got] == [(1, 3), (2, 3)]
    for rows in ([], [(5, None)]):
        assert nearest_vectors(frame(spark, rows), F.col("vec_id") % 20 == 0).count() == 0
        assert near_duplicate_vectors(frame(spark, rows)).count() == len(rows)
