"""Differences between sources against a plain count."""

import random
import re
from collections import Counter

import pytest

from labelaudit.llm import divergence as D

SCHEMA = "doc_id long, text string, lang string, source string, n string, term string"


def frame(spark, rows):
    return spark.createDataFrame([(i, *r, "clash", "clash") for i, r in enumerate(rows)], SCHEMA)


def plain(rows, in_documents, top):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    found = []
    rows = [tuple(x or "" for x in r) for r in rows]
    for lang in {r[1] for r in rows}:
        texts = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(lower))) for t, l, s in rows if l == lang]
        docs = Counter(w for _, words in texts for w in set(words))
        kept = {w for w, n in docs.items() if n >= in_documents}
        sources = {s: Counter(w for t, words in texts if t == s for w in words if w in kept) for s, _ in texts}
        everything = sum(sources.values(), Counter())

        def p(counts, word):
            return 1 + 10 ** 9 * (counts[word] + 5) // (sum(counts.values()) + 5 * len(kept))

        for s, own in sources.items():
            parts = {"pair": [(-sum(abs(p(own, w) - p(c, w)) for w in kept), o.encode()) for o, c in sources.items() if o != s],
                     "term": [(p(everything, w) - p(own, w), w.encode()) for w in own if p(own, w) > p(everything, w)]}
            for part, items in parts.items():
                for rank, (value, item) in enumerate(sorted(items)[:top if part == "term" else None], 1):
                    found.append((lang, s, part, item.decode(), -value, rank))
    return sorted(found)


def made(seed=2, n=150):
    rng = random.Random(seed)
    words = ["der", "Der", "été", "Été", "a", "b1c", "x-y", "漢字", "😀", "é", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 30))),
             rng.choice(["de", "fr", None, ""]), rng.choice(["web", "web", "web", "book", "Ünï", None])) for _ in range(n)]
    return rows + [rows[0]] * 5 + [(None, "de", "void"), ("", "zz", "only"), ("1 2 3", "zz", None), (None, None, None)]


@pytest.mark.parametrize("in_documents,top", [(3, 50), (1, 4), (1000, 50)])
def test_equals_a_plain_count(spark, in_documents, top):
    rows = made()
    got = D.divergence(frame(spark, rows), in_documents, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows, in_documents, top)


def test_partial_counts_add_up(spark, monkeypatch):
    monkeypatch.setattr(D, "HELD", 3)
    rows = made(5, 40)
    assert sorted(map(tuple, D.divergence(frame(spark, rows), 2, 9).collect())) == plain(rows, 2, 9)


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(D, "PIECE", 5)
    text = "ab cdefghij Klm, nopé " * 7 + "x" * 900 + " end"
    assert [w.decode() for part in D.terms_of(text.encode()) for w in part] == re.findall("[a-zé]+", text.lower())


def test_empty_table(spark):
    assert D.divergence(frame(spark, [])).count() == 0
