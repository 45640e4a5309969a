"""SimHash groups against a brute-force version on small rows."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from labelaudit.llm import simhash
from labelaudit.llm.graphs import components
from labelaudit.llm.simhash import near_duplicates, near_links


def plain_print(text, words=3):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    if not w:
        return 0
    shingles = [" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    texts = [None, "", " \t\n", "one", "One", "one two", "x\x1cy   z", "ÀB c d", "àb c d"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 40, 400]))]
        texts.append(" ".join(base))
        for _ in range(5):
            base = list(base)
            base[rng.randrange(len(base))] = word()
            texts.append("  ".join(base))
    texts.append("same " * 70_000)
    rows = [(i * 7 % 101, t, "extra") for i, t in enumerate(texts)]
    want = {i: plain_print(t) for i, t, _ in rows}
    groups = plain_components(list(want), lambda a, b: (want[a] ^ want[b]).bit_count() <= 2)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    assert {r["id"]: r["print"] % (1 << 64) for r in got} == want
    assert {r["id"]: r["component"] for r in got} == groups
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_exactly_what_is_near(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(8):
            for _ in range(rng.randint(1, 3)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    prints = dict(enumerate(sorted(prints)))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(i, signed(p)) for i, p in prints.items()], "id long, print long")
    links = near_links(df, max_bits)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= max_bits for r in links.collect())
    got = {r.node: r.component for r in components(links).collect()}
    want = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= max_bits)
    assert {i: got.get(i, i) for i in prints} == want


def test_repeated_rows_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "only here"), (9, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["id"] is None, r["id"] or 0, r["component"] or 0) for r in got) == [
        (False, 3, 3), (False, 3, 3), (False, 9, 9), (True, 0, 0), (True, 0, 3)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1, i) for i in range(1000, 1400)]
    got = components(spark.createDataFrame(chain + hub + [(7, 7), (None, 8)], "a long, b long"))
    want = {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1000, 1400)} | {1: 1}
    assert {r.node: r.component for r in got.collect()} == want


@pytest.mark.parametrize("meeting", [1, 2, 32])
def test_pairs_that_meet_by_chance_are_discarded_by_their_coordinates(spark, monkeypatch, meeting):
    """With fewer coordinates to meet by, more unrelated fingerprints meet; links stay the same."""
    monkeypatch.setattr(simhash, "coordinates_to_meet", lambda n: meeting)
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(12)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints] + [prints[0] ^ 7, prints[1] ^ 1]
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in enumerate(dict.fromkeys(prints))}
    df = spark.createDataFrame(list(signed.items()), "id long, print long")
    pairs = df.join(df.toDF("id2", "print2"), F.col("id") < F.col("id2")).select(
        simhash.coordinates_apart(F.col("print"), F.col("print2")).alias("apart"), simhash.bits_apart(F.col("print"), F.col("print2")).alias("bits"))
    apart = [(r["apart"], r["bits"]) for r in pairs.collect()]
    assert all(a <= b for a, b in apart) and all(a > 2 for a, b in apart if b > 8)
    linked = lambda a, b: ((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= 2
    want = plain_components(list(signed), linked)
    got = {r["node"]: r["component"] for r in components(near_links(df)).collect()}
    assert {i: got.get(i, i) for i in signed} == want
