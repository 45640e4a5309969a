"""Review detail, decision application and the evaluation upsert, checked
against plain-Python application of the rules, plus restart and
redelivery properties of the decision stream."""

import json
import os
import tempfile

import pytest
from labelaudit.plans import jobs
from labelaudit.sources.tables import read_table
from labelaudit.streaming.decisions_stream import EvaluationStore
from tests.oracle import data_dir, duck
from tests.plain_rules import  parse_entries, review_states, rows
from tests.plain_rules import same_float

AS_OF = "2025-07-01 00:00:00"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_review_detail_matches_python(spark, sf):
    d = data_dir(sf)
    want = review_states(duck(d))
    got = {r["response_id"]: r for r in jobs.review_detail(spark, d).collect()}
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert g["validation_status"] == w["validation_status"]
        assert g["question_response"] == w["question_response"]
        assert g["profane"] == w["profane"] and g["irrelevant"] == w["irrelevant"]
        assert g["rewritten_comment"] == w["rewritten_comment"]
        assert g["overall_sentiment_label"] == w["overall_sentiment_label"]
        assert g["overall_sentiment_score"] == w["overall_sentiment_score"]
        assert g["n_entries"] == len(w["entries"])


def _relevancy(h):
    if h["irrelevant"]:
        return "nonsense or irrelevant"
    if h["profane"]:
        return "profane but useful"
    return "useful"


def _pairs(entries):
    return ", ".join(f"{e['category']}:{e['subcategory']}" for e in entries if e["category"] and e["subcategory"])


def _same_entries(text, entries):
    status, parsed = parse_entries(text)
    return status == "ok" and len(parsed) == len(entries) and all(
        a["category"] == b["category"] and a["subcategory"] == b["subcategory"]
        and same_float(a["category_sentiment_score"], b["category_sentiment_score"])
        and same_float(a["subcategory_sentiment_score"], b["subcategory_sentiment_score"])
        for a, b in zip(parsed, entries))


def _run_stream(spark, d, root, max_files=None, source=None):
    from labelaudit.streaming.decisions_stream import stream_decisions

    store = EvaluationStore(spark, f"{root}/store", os.path.join(d, "evaluations.parquet"))
    q = stream_decisions(spark, source or f"{d}/decisions.parquet", read_table(spark, d, "sentiment_rows"), store,
                         f"{root}/checkpoint", max_files_per_trigger=max_files)
    q.awaitTermination()
    return store


def _without_times(df):
    return sorted((tuple(v for k, v in r.asDict().items() if k not in ("created_at", "updated_at"))
                   for r in df.collect()), key=str)
