"""Entry diff, its category roll-up and the editor-log replay, against
plain-Python versions of the rules."""

import pytest

from labelaudit.plans import jobs
from tests.oracle import data_dir, duck
from tests.plain_rules import current_evaluations, folded, parse_entries, rows


def _first_by_pair(entries):
    out = {}
    for e in entries:
        out.setdefault((e["category"], e["subcategory"]), e)
    return out


def _python_diff(con):
    out = {}
    for rid, ev in current_evaluations(con).items():
        human = parse_entries(ev["human_eval_category_sentiments"])[1]
        if not human:
            continue
        machine = parse_entries(ev["machine_eval_category_sentiments"])[1]
        m, h = _first_by_pair(machine), _first_by_pair(human)
        for pair in set(m) | set(h):
            if pair not in m:
                status = "NEW"
            elif pair not in h:
                status = "REMOVED"
            elif (abs(m[pair]["category_sentiment_score"] - h[pair]["category_sentiment_score"]) > 0.1
                  or abs(m[pair]["subcategory_sentiment_score"] - h[pair]["subcategory_sentiment_score"]) > 0.1):
                status = "MODIFIED"
            else:
                status = "SAME"
            out[(rid, *pair)] = (status, m.get(pair, {}).get("subcategory_sentiment_score"),
                                 h.get(pair, {}).get("subcategory_sentiment_score"))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_category_diff_matches_python(spark, sf):
    d = data_dir(sf)
    want = _python_diff(duck(d))
    got = {(r["response_id"], r["category"], r["subcategory"]):
           (r["status"], r["machine_subcategory_score"], r["human_subcategory_score"])
           for r in jobs.category_diff(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_category_diff_rollup_matches_python(spark, sf):
    d = data_dir(sf)
    diff = _python_diff(duck(d))
    cats = {}
    for (rid, cat, _sub), (status, _m, _h) in diff.items():
        cats.setdefault((rid, cat), []).append(status)
    want = set()
    for (rid, cat), sts in cats.items():
        m_has = any(s in ("REMOVED", "MODIFIED", "SAME") for s in sts)
        h_has = any(s in ("NEW", "MODIFIED", "SAME") for s in sts)
        if not m_has and h_has:
            want.add((rid, cat, "NEW CATEGORY"))
        if m_has and h_has and any(s in ("NEW", "MODIFIED") for s in sts):
            want.add((rid, cat, "MODIFIED"))
        if not h_has and "REMOVED" in sts:
            want.add((rid, cat, "CATEGORY REMOVED"))
        if h_has and "REMOVED" in sts:
            want.add((rid, cat, "SUBCATEGORIES REMOVED"))
    got = [(r["response_id"], r["category"], r["flag"]) for r in jobs.category_diff_rollup(spark, d).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def _replay(entries, log, first_sub):
    entries = [dict(e) for e in entries]
    scores = {}
    for e in entries:
        scores.setdefault(e["category"], e["category_sentiment_score"])
    for x in log:
        a, cat, sub, score = x["action"], x["category"], x["subcategory"], x["score"]
        if a == "select_category" and cat in first_sub and not any(e["category"] == cat for e in entries):
            entries.append({"category": cat, "category_sentiment_label": "Neutral", "category_sentiment_score": 0.0,
                            "subcategory": first_sub[cat], "subcategory_sentiment_label": "Neutral",
                            "subcategory_sentiment_score": 0.0})
            scores[cat] = 0.0
        elif a == "deselect_category":
            entries = [e for e in entries if e["category"] != cat]
            scores.pop(cat, None)
        elif a == "add_subcategory" and cat is not None and sub is not None and not any(
                e["category"] == cat and e["subcategory"] == sub for e in entries):
            entries.append({"category": cat, "category_sentiment_label": "Neutral",
                            "category_sentiment_score": scores.get(cat, 0.0), "subcategory": sub,
                            "subcategory_sentiment_label": "Neutral", "subcategory_sentiment_score": 0.0})
        elif a == "remove_subcategory":
            entries = [e for e in entries if not (e["category"] == cat and e["subcategory"] == sub)]
        elif a == "set_category_score" and score is not None:
            for e in entries:
                if e["category"] == cat:
                    e["category_sentiment_score"] = score
            scores[cat] = score
        elif a == "set_subcategory_score" and score is not None:
            for e in entries:
                if e["category"] == cat and e["subcategory"] == sub:
                    e["subcategory_sentiment_score"] = score
    return entries


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replay_edits_matches_python(spark, sf):
    d = data_dir(sf)
    con = duck(d)
    fold = folded(con)
    first_sub = {r["category"]: r["subcategory"]
                 for r in rows(con, "SELECT category, arg_min(subcategory, pair_id) AS subcategory "
                                    "FROM taxonomy GROUP BY 1")}
    logs = {}
    for e in rows(con, "SELECT * FROM label_edits ORDER BY response_id, seq, edited_at, edit_id"):
        logs.setdefault(e["response_id"], []).append(e)
    got = {r["response_id"]: r for r in jobs.replay_edits(spark, d).collect()}
    assert set(got) == set(logs)
    for rid, log in logs.items():
        start = fold[rid]["category_sentiments"] if rid in fold else []
        want = _replay(start, log, first_sub)
        g = got[rid]
        assert g["n_edits"] == len(log)
        assert [x.asDict() for x in g["category_sentiments"]] == want, rid


def test_category_correction_rates_sum_the_diff(spark):
    d = data_dir("odd")
    diff = _python_diff(duck(d))
    want = {}
    for (_rid, cat, sub), (status, _m, _h) in diff.items():
        want.setdefault((cat, sub), {"NEW": 0, "REMOVED": 0, "MODIFIED": 0, "SAME": 0})[status] += 1
    got = {(r["category"], r["subcategory"]): r for r in jobs.category_correction_rates(spark, d).collect()}
    assert set(got) == set(want)
    for k, c in want.items():
        g = got[k]
        assert (g["n_new"], g["n_removed"], g["n_modified"], g["n_same"]) == (
            c["NEW"], c["REMOVED"], c["MODIFIED"], c["SAME"])
        assert g["changed_share"] == (c["NEW"] + c["REMOVED"] + c["MODIFIED"]) / sum(c.values())
