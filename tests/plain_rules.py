"""Plain-Python versions of the labelling rules, used as brute-force
references for jobs whose result SQL cannot state (JSON with presence
rules, sequential decision application, edit replay)."""

from __future__ import annotations

import json
import math

from tests.oracle import duck

ENTRY_KEYS = ("category", "category_sentiment_label", "category_sentiment_score",
              "subcategory", "subcategory_sentiment_label", "subcategory_sentiment_score")


class _Reject(Exception):
    pass


class _Empty(Exception):
    pass


def _score(item, key):
    if key not in item:
        return 0.0
    v = item[key]
    if v is None:
        raise _Reject
    if isinstance(v, bool) or not isinstance(v, (int, float, str)):
        raise _Empty
    try:
        return float(v)
    except ValueError:
        raise _Empty from None


def parse_entries(text):
    """(status, entries) of stored category JSON text."""
    if text is None:
        return "empty", []
    try:
        data = json.loads(text)
    except ValueError:
        return "empty", []
    if data == {}:
        return "ok", []
    if not isinstance(data, list):
        return "rejected", []
    out = []
    try:
        for item in data:
            if not isinstance(item, dict):
                raise _Reject
            cs = _score(item, "category_sentiment_score")
            ss = _score(item, "subcategory_sentiment_score")
            texts = {}
            for key, default in (("category", ""), ("category_sentiment_label", "Neutral"),
                                 ("subcategory", ""), ("subcategory_sentiment_label", "Neutral")):
                v = item.get(key, default)
                if v is None:
                    raise _Empty
                texts[key] = v if isinstance(v, str) else json.dumps(v)
            out.append({"category": texts["category"],
                        "category_sentiment_label": texts["category_sentiment_label"],
                        "category_sentiment_score": cs,
                        "subcategory": texts["subcategory"],
                        "subcategory_sentiment_label": texts["subcategory_sentiment_label"],
                        "subcategory_sentiment_score": ss})
    except _Reject:
        return "rejected", []
    except _Empty:
        return "empty", []
    return "ok", out


def is_irrelevant(relevancy):
    low = (relevancy or "").lower()
    return "irrelevant" in low or "nonsense" in low


def rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def current_evaluations(con):
    from labelaudit.operators.evaluation import EVALUATIONS_CURRENT_SQL

    return {r["survey_response_id"]: r for r in rows(con, EVALUATIONS_CURRENT_SQL)}


def folded(con):
    from labelaudit.operators.fold import FOLD_REVIEWS_SQL

    return {r["response_id"]: r for r in rows(con, FOLD_REVIEWS_SQL)}


def review_states(con):
    """Current labels per review id (evaluation first, else the fold)."""
    fold, cur = folded(con), current_evaluations(con)
    out = {}
    for rid in set(fold) | set(cur):
        if rid in cur:
            e = cur[rid]
            out[rid] = {"validation_status": "completed", "question_response": e["question_response"],
                        "profane": bool(e["human_eval_profane"]),
                        "irrelevant": bool(e["human_eval_irrelevant"]),
                        "rewritten_comment": e["human_eval_rewritten_comment"],
                        "overall_sentiment_label": e["human_eval_overall_sentiment_label"],
                        "overall_sentiment_score": e["human_eval_overall_sentiment_score"],
                        "entries": parse_entries(e["human_eval_category_sentiments"])[1]}
        else:
            f = fold[rid]
            out[rid] = {"validation_status": "pending", "question_response": f["question_response"],
                        "profane": bool(f["profane"]), "irrelevant": is_irrelevant(f["response_relevancy"]),
                        "rewritten_comment": f["rewritten_comment"],
                        "overall_sentiment_label": f["overall_sentiment_label"],
                        "overall_sentiment_score": f["overall_sentiment_score"],
                        "entries": [dict(x) for x in f["category_sentiments"]]}
    return out


def _labels(text):
    if text is None:
        return None
    v = json.loads(text)
    return v if isinstance(v, dict) else None


def _to_bool(v):
    if isinstance(v, bool):
        return v
    return None


def _to_int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(float(v))
    except (TypeError, ValueError):
        return None


def apply_one(decision, state):
    """Human labels after one accept/override decision on ``state``."""
    labels = _labels(decision["updated_labels"])
    h = {k: state[k] for k in ("profane", "irrelevant", "rewritten_comment", "overall_sentiment_label",
                               "overall_sentiment_score")}
    h["entries"] = list(state["entries"])
    if decision["decision"] == "accept" or not labels:
        return h
    conv = {"profane": _to_bool, "rewritten_comment": lambda v: v if v is None or isinstance(v, str) else json.dumps(v),
            "overall_sentiment_label": lambda v: v, "overall_sentiment_score": _to_int}
    for key, f in conv.items():
        if key in labels:
            h[key] = f(labels[key])
    if "category_sentiments" in labels:
        cs = labels["category_sentiments"]
        h["entries"] = [] if cs is None else parse_entries(json.dumps(cs))[1]
    sa = labels.get("sentiment_analysis")
    h["irrelevant"] = sa["irrelevant"] if isinstance(sa, dict) and "irrelevant" in sa else False
    return h


def same_float(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def tables(tables_dir):
    return duck(tables_dir)
