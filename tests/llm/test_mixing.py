"""Source mixing: exact totals, bounded repeats, whole texts."""

import time
from collections import Counter

import numpy as np
import pytest

from labelaudit.llm.mixing import document_shares, draws, mixed_documents, permuted, targets


def test_targets_share_by_weight_and_stop_at_the_limit():
    assert targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert targets([10, 300, 90], [5, 2, 1]) == pytest.approx([30, 740 / 3, 370 / 3])
    assert targets([0, 0], [5, 2]) == [0, 0]
    assert targets([], []) == []


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutations_are_complete_and_differ_by_key(size):
    orders = [permuted(np.arange(size), np.full(size, size), np.full(size, key)).tolist() for key in (1, -5)]
    assert all(sorted(o) == list(range(size)) for o in orders)
    assert size < 17 or orders[0] != orders[1]


def rows():
    out = [(i, " ".join(f"w{i}.{j}" for j in range(i % 97)), "abc"[i % 3], 1) for i in range(300)]
    return out + [(300, None, "a", 1), (301, " \n", None, 1), (302, "one  two\n", None, 1), (303, "x", "Z", 1), (303, "x", "Z", 1)]


SCHEMA = "doc_id long, text string, source string, size int"


@pytest.mark.parametrize("block, shard", [(2_048, 1 << 22), (16, 500)])
def test_mix_takes_each_source_to_its_target(spark, block, shard):
    docs = rows()
    got = mixed_documents(spark.createDataFrame(docs, SCHEMA), block=block, shard=shard).collect()
    size, taken, words = Counter(), Counter(), Counter()
    for _, text, source, _ in docs:
        size[source] += len((text or "").split())
    for r in got:
        taken[r["source"]] += len(r["text"].split())
        words.update(r["text"].split())
    names = sorted(size, key=lambda s: (s is None, s or ""))
    want = targets([size[s] for s in names], [(5, 2, 1)[i % 3] for i in range(len(names))])
    assert {s: taken[s] for s in names} == {s: int(t + 0.5) for s, t in zip(names, want)}
    own = Counter(w for _, text, _, _ in docs for w in (text or "").split())
    assert set(words) <= set(own) and all(words[w] <= 3 * own[w] for w in words)
    assert "one  two\n" in {r["text"] for r in got} and {r["size"] for r in got} == {1}
    assert len({r["shard"] for r in got}) > 1 or shard > 500


def test_document_shares(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    first, again = (sorted(map(tuple, document_shares(spark, str(tmp_path)).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows())
    assert all(taken <= 3 * size for _, size, _, _, taken in first)
    assert sum(r[4] for r in first) == pytest.approx(sum(r[1] for r in first), abs=4)


def test_one_long_text_costs_what_many_short_ones_do(spark):
    words = [f"w{i}" for i in range(400_000)]
    took = []
    for texts in ([" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)], [" ".join(words)]):
        start = time.monotonic()
        got = mixed_documents(spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], SCHEMA)).select("text").collect()
        took.append(time.monotonic() - start)
        assert sorted(w for r in got for w in r["text"].split()) == sorted(words)
    assert took[1] < 3 * took[0] + 5


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixed_documents(empty).count() == 0
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_shares(spark, str(tmp_path)).count() == 0


def test_the_plan_of_a_mix_starts_no_python_workers_of_its_own(spark):
    drawn = draws(spark, [100, 60], [80, 120], 10, 50)
    assert "ExistingRDD" not in drawn._jdf.queryExecution().executedPlan().toString()
    assert {r["s"] for r in drawn.collect()} == {0, 1}
