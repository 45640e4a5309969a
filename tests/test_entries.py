"""Stored category JSON: parsing rules, writing and round trips."""

import json

import pytest
from pyspark.sql import functions as F

from labelaudit.functions import entries as E
from labelaudit.plans import jobs
from tests.oracle import data_dir, duck
from tests.plain_rules import current_evaluations, parse_entries

ENTRY = ('{"category": "Food", "category_sentiment_label": "Positive", "category_sentiment_score": %s, '
         '"subcategory": "Flavor", "subcategory_sentiment_label": "Positive", "subcategory_sentiment_score": 0.6}')

CASES = [
    (None, "empty", 0),
    ("", "empty", 0),
    ("null", "rejected", 0),
    ("{}", "ok", 0),
    ("5", "rejected", 0),
    ('[{"category": "Food"}, 5]', "rejected", 0),
    ("{broken", "empty", 0),
    ("[]", "ok", 0),
    (ENTRY % "0.7", "rejected", 0),                    # a single object is not an array
    ("[" + ENTRY % "0.7" + "]", "ok", 1),
    ("[" + ENTRY % '"0.3"' + "]", "ok", 1),             # numeric text
    ("[" + ENTRY % '"high"' + "]", "empty", 0),         # non-numeric text
    ("[" + ENTRY % "null" + "]", "rejected", 0),        # null score
    ("[" + ENTRY % '"high"' + ", " + ENTRY % "null" + "]", "empty", 0),   # first fault decides
    ("[" + ENTRY % "null" + ", " + ENTRY % '"high"' + "]", "rejected", 0),
    ('[{"category": "Food"}]', "ok", 1),                # defaults for missing keys
    ('[{"category": null, "category_sentiment_score": 1}]', "empty", 0),
    ("  [" + ENTRY % "-0.5" + "]  ", "ok", 1),
    ("[" + ENTRY % "0.7" + "] and more", "empty", 0),   # not JSON as a whole
    ("[{'category': 'Food'}]", "empty", 0),
    ("[" + ENTRY % '"0.5d"' + "]", "empty", 0),
]


def parsed(spark, text):
    return E.with_parsed_entries(spark.createDataFrame([(text,)], "t string"), "t", "p").first()["p"]


@pytest.mark.parametrize("text,status,n", CASES)
def test_parse_rules(spark, text, status, n):
    got = parsed(spark, text)
    assert (got["status"], len(got["entries"])) == (status, n)
    assert "0.5d" in str(text) or parse_entries(text)[0] == status


def test_missing_keys_take_defaults(spark):
    e = parsed(spark, '[{"category": "Food"}]')["entries"][0]
    assert e.asDict() == {"category": "Food", "category_sentiment_label": "Neutral",
                          "category_sentiment_score": 0.0, "subcategory": "",
                          "subcategory_sentiment_label": "Neutral", "subcategory_sentiment_score": 0.0}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_category_json_parse_matches_python(spark, sf):
    d = data_dir(sf)
    got = {r["response_id"]: r for r in jobs.category_json_parse(spark, d).collect()}
    want = current_evaluations(duck(d))
    assert set(got) == set(want)
    for rid, ev in want.items():
        status, entries = parse_entries(ev["human_eval_category_sentiments"])
        g = got[rid]
        assert g["status"] == status, (rid, ev["human_eval_category_sentiments"])
        assert g["n_entries"] == len(entries)
        assert [x.asDict() for x in g["entries"]] == entries


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_roundtrip_is_exact(spark, sf):
    rows = jobs.category_json_roundtrip(spark, data_dir(sf)).collect()
    assert rows and all(r["roundtrip_equal"] for r in rows)
    for r in rows[:200]:
        assert len(json.loads(r["json_text"])) == r["n_entries"]


def test_pair_list_keeps_trailing_space(spark):
    df = spark.createDataFrame(
        [([("Service", "Neutral", 0.0, "Wait Time- Prior to seating ", "Neutral", 0.0),
           ("Food", "Neutral", 0.0, "Flavor", "Neutral", 0.0)],)],
        "cs array<struct<category:string,category_sentiment_label:string,category_sentiment_score:double,"
        "subcategory:string,subcategory_sentiment_label:string,subcategory_sentiment_score:double>>")
    got = df.select(E.pair_list(F.col("cs")).alias("p")).first()["p"]
    assert got == "Service:Wait Time- Prior to seating , Food:Flavor"
