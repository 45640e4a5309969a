"""Reports on corrected labels, and on the people who correct them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import entries as E
from labelaudit.functions import labels as LB
from labelaudit.functions.once import rank_within
from labelaudit.functions.text import WHITESPACE_CLASS, squeezed
from labelaudit.functions.time import utc_month
from labelaudit.operators import fold as FO
from labelaudit.operators.diff import category_diff
from labelaudit.operators.evaluation import evaluations_current


def category_scores_by_store(src: DataFrame, ev: DataFrame) -> DataFrame:
    """Per store, visit month and category: number and mean score of the entries
    after corrections, beside the model's own."""
    current = E.with_parsed_entries(evaluations_current(ev, ("human_eval_category_sentiments",)),
                                    "human_eval_category_sentiments", "human")
    current = current.select(F.col("survey_response_id").alias("response_id"), "human")
    model = F.col("category_sentiments")
    both = FO.fold_reviews(src).join(current, "response_id", "left").select(
        "store_key", utc_month(F.col("visit_datetime")).alias("month"), model,
        F.when(F.col("human").isNull(), model).otherwise(F.col("human.entries")).alias("corrected"))

    def tagged(entries, side):
        return F.transform(entries, lambda e: F.struct(F.lit(side).alias("side"), e["category"].alias("category"),
                                                       e["subcategory_sentiment_score"].alias("score")))

    rows = both.select("store_key", "month", F.inline(F.concat(tagged(model, "model"), tagged(F.col("corrected"), "corrected"))))
    sides = [f(F.when(F.col("side") == side, F.col("score"))).alias(f"{side}_{name}")
             for name, f in (("score", F.avg),) for side in ("model", "corrected")]
    counts = [F.count_if(F.col("side") == side).alias(f"{side}_entries") for side in ("model", "corrected")]
    return rows.groupBy("store_key", "month", "category").agg(*counts, *sides)


def conflicting_labels(src: DataFrame) -> DataFrame:
    """Reviews whose comment others have too (letter case and white space aside)
    while their labels disagree: irrelevant for some only, or overall scores more
    than one apart."""
    rows = (FO.review_headers(src).select("response_id", squeezed(F.col("question_response")).alias("comment"), "overall_sentiment_score",
                                          LB.is_irrelevant(F.col("response_relevancy")).alias("is_irrelevant"))
            .where("comment != ''").withColumn("digest", F.sha2("comment", 256)))
    groups = (rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.count_if("is_irrelevant").alias("irrelevant_copies"),
                                         F.min("overall_sentiment_score").alias("lowest_score"),
                                         F.max("overall_sentiment_score").alias("highest_score"))
              .where("(irrelevant_copies > 0 and irrelevant_copies < copies) or highest_score - lowest_score > 1"))
    return rows.join(groups, "digest").select("response_id", "comment", "is_irrelevant", "overall_sentiment_score", "copies",
                                              "irrelevant_copies", "lowest_score", "highest_score")


def corrections_by_category(ev: DataFrame) -> DataFrame:
    """Per month of the last change, category and subcategory: how many entries
    people added, removed and rescored, and how many there were in all."""
    months = evaluations_current(ev, ("updated_at",)).select(F.col("survey_response_id").alias("response_id"),
                                                             utc_month(F.col("updated_at")).alias("month"))

    def of(status):
        return F.count_if(F.col("status") == status)

    return (category_diff(ev).join(months, "response_id").groupBy("month", "category", "subcategory")
            .agg(F.count(F.lit(1)).alias("reviews"), of("NEW").alias("added"), of("REMOVED").alias("removed"),
                 of("MODIFIED").alias("rescored")))


def reviewer_of_decisions(views: DataFrame) -> DataFrame:
    """(decision_id, view): the view that ended in each decision, of several the latest."""
    return (views.where("decision_id is not null").groupBy("decision_id")
            .agg(F.max_by(F.struct("reviewer_id", "shown_at"), F.struct("shown_at", "view_id")).alias("view")))


def reviewer_report(valid: DataFrame, applied: DataFrame, views: DataFrame) -> DataFrame:
    """Per reviewer (null for decisions without a view): decisions, corrections,
    agreement with the scores shown, and the median seconds from seeing a review
    to deciding.

    ``valid``: valid decisions; ``applied``: the labels they gave.  The median is
    taken from ranks, so a reviewer may have any number of decisions."""
    view = reviewer_of_decisions(views)
    apart = (F.coalesce("human_overall_sentiment_score", F.lit(0)) - F.coalesce("machine_overall_sentiment_score", F.lit(0)))
    close = applied.select("decision_id", (F.abs(apart) <= 1).alias("close"))
    seconds = (F.unix_micros("decided_at") - F.unix_micros("view.shown_at")) / 1e6
    rows = (valid.join(view, "decision_id", "left").join(close, "decision_id", "left")
            .select("decision_id", F.col("view.reviewer_id").alias("reviewer_id"), "decision", "corrections_made", "close",
                    F.when(seconds >= 0, seconds).alias("seconds")))
    judged = F.col("decision") != "skip"
    totals = rows.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("decisions"), *[F.count_if(F.col("decision") == d).alias(name) for d, name in
                                                (("accept", "accepts"), ("override", "overrides"), ("skip", "skips"))],
        F.coalesce(F.sum("corrections_made"), F.lit(0)).cast("bigint").alias("corrections"),
        F.count_if(judged & F.col("close")).alias("within_one"), F.count("seconds").alias("timed"))
    ranked = rank_within(rows.where("seconds is not null").select("reviewer_id", "seconds", "decision_id"), "reviewer_id",
                         [F.col("seconds"), F.col("decision_id")], wide=True)
    sizes = totals.select(F.col("reviewer_id").alias("who"), "timed")
    middle = (ranked.join(sizes, F.col("reviewer_id").eqNullSafe(F.col("who")))
              .where((F.col("rank") == F.floor((F.col("timed") + 1) / 2)) | (F.col("rank") == F.ceil((F.col("timed") + 1) / 2)))
              .groupBy("who").agg(F.avg("seconds").alias("median_seconds")))
    return (totals.join(middle, F.col("reviewer_id").eqNullSafe(F.col("who")), "left")
            .select("reviewer_id", "decisions", "accepts", "overrides", "skips", "corrections", "within_one",
                    F.try_divide("within_one", F.col("accepts") + F.col("overrides")).alias("agreement"), "median_seconds"))


# Reference SQL (DuckDB) of the reports that SQL can state.
CONFLICTING_LABELS_SQL = "WITH " + FO.FOLDED_CTE + """,
c AS (SELECT response_id, trim(regexp_replace(lower(question_response), '""" + WHITESPACE_CLASS + """+', ' ', 'g')) AS comment,
        lower(response_relevancy) LIKE '%irrelevant%' OR lower(response_relevancy) LIKE '%nonsense%' AS is_irrelevant,
        overall_sentiment_score FROM folded),
g AS (SELECT comment, count(*) AS copies, count_if(is_irrelevant) AS irrelevant_copies,
        min(overall_sentiment_score) AS lowest_score, max(overall_sentiment_score) AS highest_score
      FROM c WHERE comment <> '' GROUP BY 1)
SELECT response_id, comment, is_irrelevant, overall_sentiment_score, copies, irrelevant_copies, lowest_score, highest_score
FROM c JOIN g USING (comment)
WHERE irrelevant_copies BETWEEN 1 AND copies - 1 OR highest_score - lowest_score > 1
"""
