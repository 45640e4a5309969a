"""Reports, records and searches against plain Python over the same tables."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
import regex

from labelaudit import schemas
from labelaudit.functions.labels import signed_one_decimal
from labelaudit.operators.evaluation import review_records
from labelaudit.plans import jobs
from pyspark.sql import functions as F
from tests.oracle import data_dir, duck
from tests.plain_rules import (current_evaluations, folded, is_irrelevant, parse_entries, rows,
                               same_float)

BOTH = pytest.mark.parametrize("sf", ["sf0.01", "odd"])


def month(t):
    return t and t.date().replace(day=1)


@BOTH
def test_review_records(spark, sf):
    d = data_dir(sf)
    con = duck(d)
    fold, current = folded(con), current_evaluations(con)
    evaluated = {r["id"] for r in rows(con, "SELECT survey_response_id AS id FROM evaluations")}
    recommended = {r["id"] for r in rows(con, "SELECT recommended_review_id AS id FROM recommendations WHERE is_active")}
    want = {("random_sample", i) for i in fold if i not in evaluated} | {("recommended", i) for i in fold if i in recommended}
    parsed = {i: parse_entries(e["human_eval_category_sentiments"]) for i, e in current.items()}
    want |= {("completed", i) for i, e in current.items()
             if e["question_label"] is not None and e["question_response"] is not None and parsed[i][0] != "rejected"}
    got = {(r["status"], r["response_id"]): r for r in jobs.review_records(spark, d).collect()}
    assert set(got) == want
    for (status, i), r in got.items():
        source = current[i] if status == "completed" else fold[i]
        entries = parsed[i][1] if status == "completed" else [dict(e) for e in source["category_sentiments"]]
        assert [e.asDict() for e in r["category_sentiments"]] == entries and r["question_response"] == source["question_response"]
        assert r["irrelevant"] == (bool(source["human_eval_irrelevant"]) if status == "completed" else is_irrelevant(source["response_relevancy"]))


def test_unknown_status_is_refused():
    with pytest.raises(ValueError, match="status"):
        review_records(None, None, None, "done")


@BOTH
def test_aspect_edits_replayed_one_by_one(spark, sf):
    d = data_dir(sf)
    con = duck(d)
    stored = defaultdict(set)
    for r in jobs.aspect_payload(spark, d).collect():
        for a in schemas.ASPECTS:
            stored[str(r["response_id"]), a].add(r[f"value_{a}"])
    want = {}
    for e in rows(con, "SELECT * FROM aspect_edits WHERE response_id IS NOT NULL ORDER BY edited_at, edit_id"):
        key, action = (e["response_id"], e["aspect"]), e["action"]
        if e["aspect"] not in schemas.ASPECTS:
            continue
        if key not in want:
            start = next(iter(stored[key])) if len(stored[key]) == 1 else None
            want[key] = [start, start, 0, 0]
        w = want[key]
        v, w[2] = w[1], w[2] + 1
        if action == "enable":
            w[1] = 0.0 if v is None else v
        elif action == "disable":
            w[1] = None
        elif action == "increase" and v is not None and v < 1:
            w[1] = min(1.0, math.floor(10 * (v + 0.1) + 0.5) / 10)
        elif action == "decrease" and v is not None and v > -1:
            w[1] = max(-1.0, math.floor(10 * (v - 0.1) + 0.5) / 10)
        elif action == "enter" and v is not None and e["value"] is not None and -1 <= e["value"] <= 1:
            w[1] = e["value"]
        else:
            w[3] += 1
    got = {(r["response_id"], r["aspect"]): [r["start_value"], r["end_value"], r["edits"], r["refused"]]
           for r in jobs.replay_aspect_edits(spark, d).collect()}
    assert got == want and any(w[3] for w in want.values())


@BOTH
def test_category_scores_by_store(spark, sf):
    d = data_dir(sf)
    con = duck(d)
    current, want = current_evaluations(con), defaultdict(lambda: ([], []))
    for i, f in folded(con).items():
        model = [dict(e) for e in f["category_sentiments"]]
        human = parse_entries(current[i]["human_eval_category_sentiments"])[1] if i in current else model
        for side, entries in enumerate((model, human)):
            for e in entries:
                want[f["store_key"], month(f["visit_datetime"]), e["category"]][side].append(e["subcategory_sentiment_score"])
    got = {(r["store_key"], r["month"], r["category"]): r for r in jobs.category_scores_by_store(spark, d).collect()}
    assert set(got) == set(want)
    for key, (model, human) in want.items():
        r = got[key]
        assert (r["model_entries"], r["corrected_entries"]) == (len(model), len(human))
        assert same_float(r["model_score"], statistics.fmean(model) if model else None)
        assert same_float(r["corrected_score"], statistics.fmean(human) if human else None)


@BOTH
def test_monthly_corrections_add_up_to_the_diff(spark, sf):
    d = data_dir(sf)
    current, want = current_evaluations(duck(d)), defaultdict(Counter)
    for r in jobs.category_diff(spark, d).collect():
        want[month(current[r["response_id"]]["updated_at"]), r["category"], r["subcategory"]][r["status"]] += 1
    got = {(r["month"], r["category"], r["subcategory"]): (r["reviews"], r["added"], r["removed"], r["rescored"])
           for r in jobs.reviewer_corrections_by_category(spark, d).collect()}
    assert got == {k: (c.total(), c["NEW"], c["REMOVED"], c["MODIFIED"]) for k, c in want.items()}


@BOTH
def test_search_by_text(spark, sf):
    d = data_dir(sf)
    con = duck(d)
    by_id = defaultdict(set)
    for r in rows(con, "SELECT * FROM aspect_comments WHERE response_id IS NOT NULL AND question_response <> ''"):
        by_id[r["response_id"]].add(tuple(r.items()))
    texts = {i: dict(next(iter(found)))["question_response"] for i, found in by_id.items() if len(found) == 1}
    words = {i: Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", t.lower())) for i, t in texts.items()}
    having = Counter(w for c in words.values() for w in c)

    def weights(counts):
        raw = {w: n * math.log((1 + len(texts)) / (1 + having[w])) for w, n in counts.items()}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        return {w: x / norm for w, x in raw.items()} if norm else {}

    index, want = {i: weights(c) for i, c in words.items()}, {}
    for r in rows(con, "SELECT * FROM search_requests"):
        if len((r["query_text"] or "").strip()) >= 10:
            own = weights(Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", r["query_text"].lower())))
            found = [(sum(x * c.get(w, 0) for w, x in own.items()), i) for i, c in index.items() if str(i) != r["exclude_response_id"]]
            want[r["request_id"]] = [s for s, _ in sorted(found, key=lambda x: (-round(x[0], 6), x[1])) if s > 0][:10]
    got = defaultdict(dict)
    for r in jobs.search_by_text(spark, d).collect():
        got[r["request_id"]][r["rank"]] = r["similarity"]
        assert r["question_response"] == texts[r["response_id"]]
    assert want and {q: [s[n] for n in sorted(s)] for q, s in got.items()} == {q: pytest.approx(s) for q, s in want.items() if s}


def test_one_decimal_texts_round_the_stored_value(spark):
    scores = [0.25, 0.35, 0.45, -0.05, 0.05, 0.15, 0.0, 0.7, -0.3, 1.0, 2.95, 0.04, -3.5, None]
    texts = ["(+0.3)", "(+0.3)", "(+0.5)", "(-0.1)", "(+0.1)", "(+0.1)", "(0.0)", "(+0.7)", "(-0.3)", "(+1.0)", "(+3.0)", "(+0.0)", "(-3.5)", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "i int, s double")
    assert [r[1] for r in sorted(df.select("i", signed_one_decimal(F.col("s"))).collect())] == texts
