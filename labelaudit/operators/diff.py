"""Exactly which category entries people changed against the model.

Both entry lists of a current evaluation are exploded together with
their side and position; within a list a repeated (category, subcategory)
pair counts by its first position.  One aggregation per (review, pair)
then labels every pair NEW, REMOVED, MODIFIED (a score moved by more than
0.1) or SAME.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import entries as E
from labelaudit.operators.evaluation import evaluations_current

TOLERANCE = 0.1


def diff_pairs(ev: DataFrame) -> DataFrame:
    """One row per (review, category, subcategory) in either entry list of
    a current evaluation with human entries, with the first machine entry
    ``m`` and first human entry ``h`` of that pair (null where absent).

    Both lists are parsed once, tagged with side and position, exploded
    together and folded by one aggregation keyed by review and pair."""
    cur = evaluations_current(ev, ("machine_eval_category_sentiments", "human_eval_category_sentiments"))
    cur = E.with_parsed_entries(cur, "machine_eval_category_sentiments", "_m")
    cur = E.with_parsed_entries(cur, "human_eval_category_sentiments", "_h")
    cur = cur.where(F.size("_h.entries") > 0)

    def tag(side):
        return lambda e, i: F.struct(F.lit(side).alias("side"), i.alias("pos"), e.alias("e"))

    tagged = F.concat(F.transform("_m.entries", tag(0)), F.transform("_h.entries", tag(1)))
    x = cur.select(F.col("survey_response_id").alias("response_id"), F.explode(tagged).alias("t"))

    def first(side):
        on = F.col("t.side") == side
        return F.min_by(F.when(on, F.col("t.e")), F.when(on, F.col("t.pos")))

    return (x.groupBy("response_id", F.col("t.e.category").alias("category"),
                      F.col("t.e.subcategory").alias("subcategory"))
            .agg(first(0).alias("m"), first(1).alias("h")))


def _status(m, h):
    moved = ((F.abs(m["category_sentiment_score"] - h["category_sentiment_score"]) > TOLERANCE)
             | (F.abs(m["subcategory_sentiment_score"] - h["subcategory_sentiment_score"]) > TOLERANCE))
    return (F.when(m.isNull(), F.lit("NEW"))
            .when(h.isNull(), F.lit("REMOVED"))
            .when(F.coalesce(moved, F.lit(False)), F.lit("MODIFIED"))
            .otherwise(F.lit("SAME")))


def category_diff(ev: DataFrame) -> DataFrame:
    p = diff_pairs(ev)
    return p.select("response_id", "category", "subcategory",
                    _status(F.col("m"), F.col("h")).alias("status"),
                    F.col("m.subcategory_sentiment_score").alias("machine_subcategory_score"),
                    F.col("h.subcategory_sentiment_score").alias("human_subcategory_score"))


def category_diff_rollup(ev: DataFrame) -> DataFrame:
    """Category-level flags of the entry diff, per review and category."""
    d = category_diff(ev)
    s = F.col("status")
    g = d.groupBy("response_id", "category").agg(
        F.bool_or(s.isin("REMOVED", "MODIFIED", "SAME")).alias("m_has"),
        F.bool_or(s.isin("NEW", "MODIFIED", "SAME")).alias("h_has"),
        F.bool_or(s.isin("NEW", "MODIFIED")).alias("changed"),
        F.bool_or(s == "REMOVED").alias("removed"))
    flags = F.array(
        F.when(~F.col("m_has") & F.col("h_has"), F.lit("NEW CATEGORY")),
        F.when(F.col("m_has") & F.col("h_has") & F.col("changed"), F.lit("MODIFIED")),
        F.when(~F.col("h_has") & F.col("removed"), F.lit("CATEGORY REMOVED")),
        F.when(F.col("h_has") & F.col("removed"), F.lit("SUBCATEGORIES REMOVED")))
    return g.select("response_id", "category", F.explode(F.filter(flags, lambda f: f.isNotNull())).alias("flag"))


def category_correction_rates(ev: DataFrame) -> DataFrame:
    """Per (category, subcategory): how often people added, removed,
    rescored or kept it across evaluated reviews, and the changed share;
    shows where the model's entries are corrected most."""
    d = category_diff(ev)
    s = F.col("status")
    g = d.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(s == "NEW").alias("n_new"),
        F.count_if(s == "REMOVED").alias("n_removed"),
        F.count_if(s == "MODIFIED").alias("n_modified"),
        F.count_if(s == "SAME").alias("n_same"))
    return g.withColumn("changed_share",
                        ((F.col("n_new") + F.col("n_removed") + F.col("n_modified")) / F.col("n_pairs"))
                        .cast("double"))
