"""Labels as shown, sessions, settled labels and shifts against plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from labelaudit import schemas
from labelaudit.operators import viewing as VW
from labelaudit.operators.metrics import agreement_shifts
from labelaudit.plans import jobs
from labelaudit.sources.stored import StoredTable
from labelaudit.sources.tables import read_table
from labelaudit.streaming.views_stream import stream_views
from tests.oracle import data_dir, duck
from tests.plain_rules import  rows, same_float

BOTH = pytest.mark.parametrize("sf", ["sf0.01", "odd"])
LABELS = ("profane", "irrelevant", "rewritten_comment", "overall_sentiment_label", "overall_sentiment_score", "entries")


def views_of(con):
    return {v["view_id"]: v for v in rows(con, "SELECT * FROM review_views")}


def test_a_decision_at_the_moment_of_a_view_was_not_seen(spark):
    """One hot review, made up: a decision and a view in every minute, in reverse order."""
    at = lambda i: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i)
    labels = [(False, False, None, None, i, []) for i in range(101)]
    kinds = "{0}_profane boolean, {0}_irrelevant boolean, {0}_rewritten_comment string, {0}_overall_sentiment_label string, {0}_overall_sentiment_score int, {0}_entries array<string>"
    steps = spark.createDataFrame([("hot", i, f"d{i}", at(i), *labels[i]) for i in range(100, 0, -1)],
                                  "response_id string, step int, decision_id string, decided_at timestamp, " + kinds.format("after"))
    views = spark.createDataFrame([(f"v{i}", "hot", "ann", at(i), f"d{i + 3}") for i in range(100)] * 2, schemas.REVIEW_VIEWS)
    state = spark.createDataFrame([("hot", *labels[0])], "response_id string, " + kinds.format("x").replace("x_entries", "category_sentiments").replace("x_", ""))
    for r in VW.labels_as_shown(views, steps, state).collect():
        i = int(r["view_id"][1:])
        assert r["steps_before"] == r["shown_overall_sentiment_score"] == max(0, i - 1)
        assert r["overtaken_by"] == (None if i > 97 else 2 + (i > 0))


def plain_sessions(views, minutes=30):
    out = []
    people = defaultdict(list)
    for v in views:
        if v["reviewer_id"] is not None:
            people[v["reviewer_id"]].append(v)
    for who, own in people.items():
        own.sort(key=lambda v: v["shown_at"])
        for v in own:
            if out and out[-1][0] == who and v["shown_at"] - out[-1][1][-1]["shown_at"] < dt.timedelta(minutes=minutes):
                out[-1][1].append(v)
            else:
                out.append((who, [v]))
    return sorted((who, s[0]["shown_at"], s[-1]["shown_at"], len(s), len({v["response_id"] for v in s} - {None}),
                   len({v["decision_id"] for v in s} - {None}), (s[-1]["shown_at"] - s[0]["shown_at"]).total_seconds() / 60) for who, s in out)


@BOTH
def test_sessions_equal_a_plain_loop(spark, sf):
    got = sorted(map(tuple, jobs.reviewer_sessions(spark, data_dir(sf)).collect()))
    views = [v | {"shown_at": v["shown_at"].replace(tzinfo=None)} for v in views_of(duck(data_dir(sf))).values()]
    want = plain_sessions(views)
    assert [g[:6] for g in got] == [w[:6] for w in want] and all(same_float(g[6], w[6]) for g, w in zip(got, want))


def test_late_views_join_sessions_across_restarts(spark, tmp_path):
    """Views are made up: every second one arrives later, some exactly a gap apart, some twice."""
    at = lambda m: dt.datetime(2025, 3, 1) + dt.timedelta(minutes=m)
    made = [(f"v{i}", f"r{i % 4}", "ann", at(20 * i), None) for i in range(12)] + [("edge", None, "ann", at(250), "d"), (
        "edge2", None, "ann", at(279.99), "d"), ("bob", "r1", "bob", at(0), None), ("none", "r1", None, at(0), None)]
    stored = StoredTable(spark, f"{tmp_path}/views", schemas.REVIEW_VIEWS)
    for part in (made[::2], made[1::2], made[:5]):
        spark.createDataFrame(part, schemas.REVIEW_VIEWS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream_views(spark, f"{tmp_path}/feed", stored, f"{tmp_path}/checkpoint").awaitTermination()
    got = sorted(map(tuple, VW.reviewer_sessions(stored.read()).collect()))
    want = plain_sessions([dict(zip(schemas.REVIEW_VIEWS.names, v)) for v in made])
    assert [g[:6] for g in got] == [w[:6] for w in want] and len(got) == 3


def plain_settled(votes, rounds=50):
    reviews = defaultdict(dict)
    for review, who, label in votes:
        reviews[review][who] = label
    reviews = {r: v for r, v in reviews.items() if len(v) > 1}
    labels = sorted({x for v in reviews.values() for x in v.values()})
    p = {r: {x: list(v.values()).count(x) / len(v) for x in labels} for r, v in reviews.items()}
    for _ in range(rounds):
        n, right = Counter(), Counter()
        for r, v in reviews.items():
            for who, label in v.items():
                n[who] += 1
                right[who] += p[r][label]
        trust = {who: (1 + right[who]) / (2 + n[who]) for who in n}
        for r, v in reviews.items():
            raw = {x: math.prod(trust[w] if x == y else (1 - trust[w]) / max(1, len(labels) - 1) for w, y in v.items()) for x in labels}
            p[r] = {x: raw[x] / sum(raw.values()) for x in labels}
    return {r: (min(p[r], key=lambda x: (-round(p[r][x], 6), x)), p[r], trust) for r in reviews}


def test_settled_labels_equal_a_plain_loop_and_find_who_is_reliable(spark):
    """Votes are made up: five people, one of whom guesses."""
    rng, truth, votes = random.Random(4), {}, []
    for i in range(300):
        truth[f"r{i}"] = rng.choice(["Negative", "Neutral", "Positive"])
        for who, r in (("a", .95), ("b", .9), ("c", .8), ("d", .85), ("guess", 1 / 3)):
            if rng.random() < 0.7:
                wrong = [x for x in ("Negative", "Neutral", "Positive") if x != truth[f"r{i}"]]
                votes.append((f"r{i}", who, truth[f"r{i}"] if rng.random() < r else rng.choice(wrong)))
    want = plain_settled(votes)
    got = {r["response_id"]: r for r in VW.settled_labels(spark.createDataFrame(votes, "response_id string, reviewer_id string, label string")).collect()}
    assert set(got) == set(want)
    for i, (label, p, trust) in want.items():
        r = got[i]
        assert r["label"] == label and math.isclose(r["probability"], p[label], abs_tol=1e-9)
        assert r["votes"] == len(r["voters"]) and r["agreeing"] == sum(v["label"] == label for v in r["voters"])
        assert all(math.isclose(v["reliability"], trust[v["reviewer_id"]], abs_tol=1e-9) for v in r["voters"])
    assert trust["guess"] < 0.5 < 0.75 < min(trust[w] for w in "abcd")
    assert sum(truth[i] == r["label"] for i, r in got.items()) > 0.9 * len(got)


@BOTH
def test_settled_labels_of_the_tables(spark, sf):
    got = jobs.settled_labels(spark, data_dir(sf)).collect()
    assert all(r["votes"] > 1 and 0 < r["probability"] <= 1 for r in got)
    assert [v["reviewer_id"] for r in got for v in r["voters"]] == [w for r in got for w in sorted(v["reviewer_id"] for v in r["voters"])]


def plain_shift(months):
    def fit(part):
        n, w = sum(x[1] for x in part), sum(x[2] for x in part)
        return sum(x * math.log(x / n) for x in (w, n - w) if x)
    splits = [(-round(2 * (fit(months[:i]) + fit(months[i:]) - fit(months)), 6), months[i][0], i) for i in range(1, len(months))]
    strength, month, i = min(splits)
    return month, i, -strength + 0.0, round(min(1, len(splits) * math.erfc(math.sqrt(max(0, -strength) / 2))), 6)


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    """Stores are made up: one shifts in its seventh month, one never does, one has a single month."""
    month = lambda i: dt.date(2024, 1 + i, 1)
    made = [("shift", month(i), 100, 90 if i < 6 else 60) for i in range(12)] + [("flat", month(i), 50, 40) for i in range(12)]
    made += [("once", month(0), 9, 9)] + [("all", month(i), 7, 7) for i in range(3)]
    got = {r["store_key"]: r for r in agreement_shifts(spark.createDataFrame(made, "store_key string, month date, reviews long, within_one long")).collect()}
    assert set(got) == {"shift", "flat", "all"}
    assert got["shift"]["month"] == month(6) and got["shift"]["p_value"] < 1e-6
    assert got["shift"]["accuracy_before"] == 0.9 and got["shift"]["accuracy_after"] == 0.6 and got["shift"]["reviews_after"] == 600
    assert all((got[s]["strength"], got[s]["p_value"], got[s]["month"]) == (0, 1, month(1)) for s in ("flat", "all"))


@BOTH
def test_shifts_of_the_tables_equal_a_plain_search(spark, sf):
    stores = defaultdict(list)
    for r in jobs.store_month_agreement(spark, data_dir(sf)).collect():
        stores[r["store_key"]].append((r["month"], r["reviews"], r["within_one"]))
    want = {s: plain_shift(sorted(m)) for s, m in stores.items() if len(m) > 1}
    got = {r["store_key"]: r for r in jobs.agreement_shifts(spark, data_dir(sf)).collect()}
    assert set(got) == set(want)
    for s, (month, _, strength, p) in want.items():
        assert got[s]["month"] == month and abs(got[s]["strength"] - strength) < 2e-6 and abs(got[s]["p_value"] - p) < 2e-6
