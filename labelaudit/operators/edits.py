"""Category-editor edit logs applied to model entries.

An edit log row is (review, seq, action, category, subcategory, score).
Actions: ``select_category`` (adds the category's first taxonomy
subcategory at 0, Neutral), ``deselect_category`` (removes all its
entries), ``add_subcategory`` (adds the pair unless present, inheriting
the category's current score), ``remove_subcategory``,
``set_category_score`` (category score of all the category's entries) and
``set_subcategory_score``.  Unknown actions are ignored; names compare
exactly; an edit without the names it needs changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit import schemas
from labelaudit.functions.labels import step_clamp
from labelaudit.operators import fold as FO
from labelaudit.operators.quality import aspect_value


def _latest_category_scores(edits: DataFrame) -> DataFrame:
    e = edits.where((F.col("action") == "set_category_score") & F.col("score").isNotNull())
    return (e.groupBy("response_id", "category")
            .agg(F.max_by("score", F.struct("seq", "edited_at", "edit_id")).alias("score")))


def set_category_score(edits: DataFrame, rv: DataFrame) -> DataFrame:
    """Entries changed by the latest category-score edit of their review and
    category: the category score becomes the edit's, the other stays."""
    s = _latest_category_scores(edits)
    x = FO.explode_entries(rv).select("response_id", "position", "entry",
                                      F.col("entry.category").alias("category"))
    j = x.join(s, ["response_id", "category"])
    return j.select("response_id", "position", "category",
                    F.col("entry.subcategory").alias("subcategory"),
                    F.col("score").alias("category_sentiment_score"), "entry.subcategory_sentiment_score")


def score_clamp(edits: DataFrame) -> DataFrame:
    """Whether each edited score is within [-1, 1], and the value the
    slider holds."""
    e = edits.where(F.col("score").isNotNull())
    return e.select("edit_id", F.col("score").between(-1.0, 1.0).alias("in_range"),
                    step_clamp(F.col("score")).alias("clamped"))


def _entry(cat, cat_score, sub):
    return F.struct(cat.alias("category"), F.lit("Neutral").alias("category_sentiment_label"),
                    cat_score.cast("double").alias("category_sentiment_score"),
                    sub.alias("subcategory"), F.lit("Neutral").alias("subcategory_sentiment_label"),
                    F.lit(0.0).alias("subcategory_sentiment_score"))


def _with(e, **changes):
    return F.struct(*[(changes[f] if f in changes else e[f]).alias(f) for f in schemas.ENTRY_FIELDS])


def _step(acc, x):
    entries, scores = acc["entries"], acc["scores"]
    cat, sub, score, action = x["category"], x["subcategory"], x["score"], x["action"]

    # Null names match nothing, so an edit without them changes nothing.
    def same_cat(e):
        return F.coalesce(e["category"] == cat, F.lit(False))

    def same_pair(e):
        return F.coalesce((e["category"] == cat) & (e["subcategory"] == sub), F.lit(False))

    known = F.filter(scores, lambda s: s["category"] == cat)
    cat_score = F.coalesce(F.try_element_at(known, F.lit(-1))["score"], F.lit(0.0))
    has_cat = F.exists(entries, same_cat)
    select = (action == "select_category") & x["first_sub"].isNotNull() & ~has_cat
    new_entries = (
        F.when(select, F.concat(entries, F.array(_entry(cat, F.lit(0.0), x["first_sub"]))))
        .when(action == "deselect_category", F.filter(entries, lambda e: ~same_cat(e)))
        .when((action == "add_subcategory") & cat.isNotNull() & sub.isNotNull()
              & ~F.exists(entries, same_pair),
              F.concat(entries, F.array(_entry(cat, cat_score, sub))))
        .when(action == "remove_subcategory", F.filter(entries, lambda e: ~same_pair(e)))
        .when((action == "set_category_score") & score.isNotNull(),
              F.transform(entries, lambda e: F.when(same_cat(e), _with(e, category_sentiment_score=score))
                          .otherwise(e)))
        .when((action == "set_subcategory_score") & score.isNotNull(),
              F.transform(entries, lambda e: F.when(same_pair(e), _with(e, subcategory_sentiment_score=score))
                          .otherwise(e)))
        .otherwise(entries))

    def score_row(v):
        return F.array(F.struct(cat.alias("category"), v.cast("double").alias("score")))

    drop_cat = F.filter(scores, lambda s: ~same_cat(s))
    new_scores = (
        F.when(select, F.concat(drop_cat, score_row(F.lit(0.0))))
        .when(action == "deselect_category", drop_cat)
        .when((action == "set_category_score") & score.isNotNull() & cat.isNotNull(),
              F.concat(drop_cat, score_row(score)))
        .otherwise(scores))
    return F.struct(new_entries.alias("entries"), new_scores.alias("scores"))


def replay_edits(edits: DataFrame, rv: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each edited review's entry list after replaying its log in (seq,
    edited_at, edit_id) order on its folded entries (empty when the review
    does not fold).  One row per review with edits."""
    first_sub = taxonomy.groupBy("category").agg(F.min_by("subcategory", "pair_id").alias("first_sub"))
    e = edits.join(first_sub, "category", "left")
    logs = e.groupBy("response_id").agg(F.array_sort(F.collect_list(F.struct(
        "seq", "edited_at", "edit_id", "action", "category", "subcategory", "score", "first_sub"))).alias("log"))
    base = logs.join(rv.select("response_id", "category_sentiments"), "response_id", "left")
    start_entries = F.coalesce(F.col("category_sentiments"), F.array().cast(schemas.ENTRIES))
    first_scores = F.transform(
        F.array_distinct(F.transform(start_entries, lambda x: x["category"])),
        lambda c: F.struct(c.alias("category"),
                           F.try_element_at(F.filter(start_entries, lambda x: x["category"] == c),
                                            F.lit(1))["category_sentiment_score"]
                           .alias("score")))
    zero = F.struct(start_entries.alias("entries"), first_scores.alias("scores"))
    out = F.aggregate("log", zero, _step)
    return base.select("response_id", F.size("log").alias("n_edits"),
                       out["entries"].alias("category_sentiments"),
                       F.size(out["entries"]).alias("n_entries"))


def _move(acc, x):
    """One slider edit on (value, refused)."""
    v, action = acc["value"], x["action"]

    def stepped(by):
        return F.floor((v + by) * 10 + 0.5) / 10

    applies = (F.when(action.isin("enable", "disable"), F.lit(True))
               .when(action == "increase", v < 1)
               .when(action == "decrease", v > -1)
               .when(action == "enter", v.isNotNull() & x["value"].between(-1.0, 1.0)))
    applies = F.coalesce(applies, F.lit(False))
    value = (F.when(action == "enable", F.coalesce(v, F.lit(0.0)))
             .when(action == "increase", F.least(stepped(0.1), F.lit(1.0)))
             .when(action == "decrease", F.greatest(stepped(-0.1), F.lit(-1.0)))
             .when(action == "enter", x["value"]))
    return F.struct(F.when(applies, value).otherwise(v).alias("value"),
                    (acc["refused"] + F.when(applies, 0).otherwise(1)).cast("bigint").alias("refused"))


def replay_aspect_edits(edits: DataFrame, comments: DataFrame) -> DataFrame:
    """Value of every edited aspect before and after its edits, in the order
    (edited_at, edit_id), with the number of edits and of those refused.

    Sliders move in steps of 0.1 within [-1, 1]; what would leave that range,
    needs a value where none is set, or is unknown is refused and changes
    nothing.  The start is the stored value, if all rows of the review agree."""
    log = (edits.where(F.col("response_id").isNotNull() & F.col("aspect").isin(list(schemas.ASPECTS)))
           .groupBy("response_id", "aspect")
           .agg(F.array_sort(F.collect_list(F.struct("edited_at", "edit_id", "action", "value"))).alias("log")))
    values = comments.select(F.col("response_id").cast("string").alias("response_id"),
                             *[aspect_value(F.col(f"aspect_{a}")).alias(a) for a in schemas.ASPECTS])
    agreed = [F.when((F.min(a) == F.max(a)) & (F.count(a) == F.count(F.lit(1))), F.min(a)).alias(a)
              for a in schemas.ASPECTS]
    start = (values.join(log.select("response_id").distinct(), "response_id", "left_semi")
             .groupBy("response_id").agg(*agreed)
             .unpivot("response_id", list(schemas.ASPECTS), "aspect", "start_value"))
    moved = F.aggregate("log", F.struct(F.col("start_value").alias("value"), F.lit(0).cast("bigint").alias("refused")), _move)
    return (log.join(start, ["response_id", "aspect"], "left").withColumn("end", moved)
            .select("response_id", "aspect", "start_value", F.col("end.value").alias("end_value"),
                    F.size("log").cast("bigint").alias("edits"), "end.refused"))


# Reference SQL (DuckDB) of the edit jobs.
SCORE_CLAMP_SQL = """
SELECT edit_id, score BETWEEN -1 AND 1 AS in_range, round(least(greatest(score, -1.0), 1.0), 1) AS clamped
FROM label_edits WHERE score IS NOT NULL
"""

SET_CATEGORY_SCORE_SQL = "WITH " + FO.FOLDED_CTE + """,
latest AS (
  SELECT response_id, category, arg_max(score, (seq, edited_at, edit_id)) AS score
  FROM label_edits WHERE action = 'set_category_score' AND score IS NOT NULL GROUP BY 1, 2),
entries AS (
  SELECT response_id, unnest(category_sentiments) AS e,
         generate_subscripts(category_sentiments, 1) AS position FROM folded)
SELECT x.response_id, CAST(x.position AS INT) AS position, x.e.category AS category,
  x.e.subcategory AS subcategory, l.score AS category_sentiment_score, x.e.subcategory_sentiment_score
FROM entries x JOIN latest l ON l.response_id = x.response_id AND l.category = x.e.category
"""
