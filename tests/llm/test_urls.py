"""URL filter: rules as stated, and a language model for the rest."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import numpy as np

from labelaudit.llm.urls import ORDER, grams_of, judge, likelihood_ratios

SCHEMA = "page_id long, url string, rule string"
BLOCKED = ("example.com", "/en/")


def made(n=600):
    """Allowed hosts and blocked ones differ in their syllables; neither rule fits .org."""
    rng = random.Random(2)
    part = lambda good: "".join(rng.choice(["ka", "lo", "mi"] if good else ["xx", "zq", "vj"]) for _ in range(5))
    rows = []
    for i in range(n):
        good = i % 2 == 0
        host = part(good) + (".org" if i % 3 == 0 else ".shop.com" if good else ".example.com")
        rows.append((i, f"https://{host}/en/{part(good)}?x={i}", None))
    return rows


def test_rules_hosts_and_paths(spark):
    urls = {1: "http://WWW.Example.com/en/a?b", 2: "https://example.com/en/x#y", 3: "https://a.b.net/fr/1", 4: "http://notexample.com/",
            5: "http://com", 6: None, 7: "no scheme", 8: "x://EXÄMPLE.com/?http://a", 9: "", 10: "http://example.com?/en/", 11: "http://net/es/"}
    got = {r["id"]: r for r in judge(spark.createDataFrame([(i, u, None) for i, u in urls.items()], SCHEMA)).collect()}
    assert {i: r["rule"] for i, r in got.items()} == {
        1: "www.example.com/en/", 2: "example.com/en/", 3: "net/fr/", 4: "com/", 5: None, 6: None, 7: None,
        8: "com/", 9: None, 10: None, 11: "net/es/"}
    assert [got[i]["verdict"] for i in (1, 2, 3, 4, 8, 11)] == ["allow", "block", "block", "allow", "allow", "block"]
    assert (got[8]["host"], got[8]["path"], got[6]["host"], got[6]["path"]) == ("exÄmple.com", "/", "", "")
    for i in (1, 2, 3, 10):
        split = urlsplit(urls[i])
        assert (got[i]["host"], got[i]["path"]) == (re.sub("[A-Z]", lambda m: m[0].lower(), split.netloc), split.path)


def test_urls_without_a_rule_are_judged_by_their_characters(spark):
    got = judge(spark.createDataFrame(made(), SCHEMA)).where("rule is null").collect()
    assert len(got) > 150
    assert all(r["verdict"] == ("allow" if r["id"] % 2 == 0 else "block") for r in got)


def test_scores_do_not_depend_on_neighbours(spark):
    urls = ["http://a.com/", "", "é" * 9, "http://a.com/"]
    gram = np.unique(grams_of(urls)[0])
    ratio = np.random.default_rng(0).normal(size=len(gram))
    together = likelihood_ratios(urls, gram, ratio)
    assert np.allclose(together, [likelihood_ratios([u], gram, ratio)[0] for u in urls]) and together[1] == 0


def test_scores_follow_from_exact_counts_of_many_contexts(spark):
    """Random URLs, made up for this test, have hundreds of thousands of contexts."""
    rng = random.Random(5)
    rows = [(i, f"https://{rng.randbytes(30).hex()}.{'com' if i % 2 else 'net'}/fr/{rng.randbytes(30).hex()}", None)
            for i in range(1_500)]
    got = judge(spark.createDataFrame(rows, SCHEMA))
    taught = got.selectExpr("url", "verdict", "pmod(xxhash64(url), 5) != 0 as taught").where("taught").collect()
    seen = {side: (Counter(), Counter()) for side in ("allow", "block")}

    def contexts(url):
        data = [None] * ORDER + [*url.encode()]
        for at in range(ORDER, len(data)):
            yield [(tuple(data[at - k:at]), data[at]) for k in range(ORDER + 1)]

    for r in taught:
        before, with_byte = seen[r["verdict"]]
        for found in contexts(r["url"]):
            before.update(c for c, _ in found)
            with_byte.update(found)
    for r in got.where("id < 40").collect():
        total = 0
        for found in contexts(r["url"]):
            for side, sign in (("allow", 1), ("block", -1)):
                p, (before, with_byte) = 1 / 256, seen[side]
                for c, byte in found:
                    p = (with_byte[c, byte] + p) / (before[c] + 1)
                total += sign * math.log(p)
        assert math.isclose(r["score"], total / len(r["url"]), abs_tol=1e-9)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0
