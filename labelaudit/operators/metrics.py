"""Audit metrics: totals, agreement between model and people, extremes.

The overview counts agreement over the *joined rows* of the
source and evaluation tables, so a review with many category rows weighs
more.  Joining raw rows fans out (rows x evaluations per id); instead each
side is pre-aggregated to counts per (id, score) and the join multiplies
counts.  The result is exact, and partial aggregation absorbs hot ids
before any shuffle.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelaudit.functions import labels as LB
from labelaudit.functions import time as TM
from labelaudit.operators import fold as FO
from labelaudit.operators.evaluation import evaluations_current


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0)).cast("double")


def _source_counts(src: DataFrame) -> DataFrame:
    extreme = (LB.is_extreme(F.col("category_sentiment_score"))
               | LB.is_extreme(F.col("subcategory_sentiment_score")))
    return (src.where(F.col("survey_response_id").isNotNull())
            .groupBy(F.col("survey_response_id").alias("id"),
                     F.coalesce("overall_sentiment_score", F.lit(0)).alias("o"))
            .agg(F.count(F.lit(1)).alias("c"), F.max(extreme).alias("x")))


def _evaluation_counts(ev: DataFrame) -> DataFrame:
    return (ev.where(F.col("survey_response_id").isNotNull())
            .groupBy(F.col("survey_response_id").alias("id"),
                     F.coalesce("human_eval_overall_sentiment_score", F.lit(0)).alias("h"))
            .agg(F.count(F.lit(1)).alias("e")))


def _row_agreement(src: DataFrame, ev: DataFrame):
    """Per (id, orig, human) pair counts of joined rows, full outer so that
    ids of either side are still counted."""
    s, e = _source_counts(src), _evaluation_counts(ev)
    j = s.join(e, "id", "full_outer")
    w = F.col("c") * F.col("e")
    return j, w


def metrics_overview(src: DataFrame, ev: DataFrame, sample_size: int = 20) -> DataFrame:
    """The one-row audit overview."""
    j, w = _row_agreement(src, ev)
    agg = j.agg(
        F.countDistinct(F.when(F.col("c").isNotNull(), F.col("id"))).alias("total_reviews"),
        F.countDistinct(F.when(F.col("e").isNotNull(), F.col("id"))).alias("completed_total"),
        F.countDistinct(F.when(F.col("x"), F.col("id"))).alias("recommended_reviews"),
        F.coalesce(F.sum(w), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.abs(F.col("o") - F.col("h")) <= 1, w)), F.lit(0)).alias("accurate_rows"),
        F.coalesce(F.sum(F.when(F.col("o") != F.col("h"), w)), F.lit(0)).alias("changed_rows"))
    acc = _ratio(F.col("accurate_rows"), F.col("joined_rows"))
    cpr = _ratio(F.col("changed_rows"), F.col("completed_total"))
    return agg.select(
        "total_reviews",
        F.least(F.lit(sample_size).cast("long"), F.col("total_reviews")).alias("total_random_sample"),
        "completed_total", "recommended_reviews",
        F.col("joined_rows").cast("long").alias("joined_rows"),
        F.col("accurate_rows").cast("long").alias("accurate_rows"),
        F.col("changed_rows").cast("long").alias("changed_rows"),
        acc.alias("average_accuracy_raw"), cpr.alias("corrections_per_review_raw"),
        F.bround(acc, 2).alias("average_accuracy"), F.bround(cpr, 1).alias("corrections_per_review"))


def agreement_metrics(src: DataFrame, ev: DataFrame) -> DataFrame:
    """Agreement on the overall score per joined row (as the overview
    counts it) and per review (folded header vs current evaluation)."""
    j, w = _row_agreement(src, ev)
    rows = j.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("row_total"),
        F.coalesce(F.sum(F.when(F.abs(F.col("o") - F.col("h")) <= 1, w)), F.lit(0)).cast("long").alias("row_within_one"),
        F.coalesce(F.sum(F.when(F.col("o") != F.col("h"), w)), F.lit(0)).cast("long").alias("row_changed"))
    pairs = _review_pairs(src, ev)
    reviews = pairs.agg(
        F.count(F.lit(1)).alias("review_total"),
        F.count_if(F.abs(F.col("o") - F.col("h")) <= 1).alias("review_within_one"),
        F.count_if(F.col("o") != F.col("h")).alias("review_changed"))
    # Two one-row aggregates side by side.
    both = rows.withColumn("_k", F.lit(1)).join(reviews.withColumn("_k", F.lit(1)), "_k")
    return both.select(
        "row_total", "row_within_one", "row_changed",
        _ratio(F.col("row_within_one"), F.col("row_total")).alias("row_accuracy"),
        "review_total", "review_within_one", "review_changed",
        _ratio(F.col("review_within_one"), F.col("review_total")).alias("review_accuracy"))


def _review_pairs(src: DataFrame, ev: DataFrame) -> DataFrame:
    rv = FO.review_headers(src).select(
        "response_id", "store_key", "visit_datetime",
        F.coalesce("overall_sentiment_score", F.lit(0)).alias("o"))
    cur = evaluations_current(ev, ("human_eval_overall_sentiment_score",)).select(
        F.col("survey_response_id").alias("response_id"),
        F.coalesce("human_eval_overall_sentiment_score", F.lit(0)).alias("h"))
    return rv.join(cur, "response_id")


def store_month_agreement(src: DataFrame, ev: DataFrame) -> DataFrame:
    """Per-review agreement grouped by store and UTC visit month."""
    p = _review_pairs(src, ev)
    g = p.groupBy("store_key", TM.utc_month(F.col("visit_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.abs(F.col("o") - F.col("h")) <= 1).alias("within_one"),
        F.count_if(F.col("o") != F.col("h")).alias("changed"))
    return g.withColumn("accuracy", _ratio(F.col("within_one"), F.col("reviews")))


def agreement_shifts(months: DataFrame) -> DataFrame:
    """For every store with two months or more, the month since which model and
    people agree more or less often than before.

    ``months`` is what :func:`store_month_agreement` gives.  Every split of a
    store's months is rated by how much better two shares of agreement explain the
    counts than one (twice the log-likelihood ratio); the strongest counts.  Its
    p-value is that of a chi-squared test, times the number of splits tried."""
    before = Window.partitionBy("store_key").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    store = Window.partitionBy("store_key")
    sums = months.select("store_key", "month", *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("reviews", "within_one")
                                                 for name, w in (("before", before), ("all", store))],
                         (F.count(F.lit(1)).over(store) - 1).alias("splits"))
    sums = sums.where("reviews_before is not null").select(
        "*", *[(F.col(f"{c}_all") - F.col(f"{c}_before")).alias(f"{c}_after") for c in ("reviews", "within_one")])

    def fit(part: str) -> Column:
        n, w = F.col(f"reviews_{part}"), F.col(f"within_one_{part}")
        return sum(F.when(x > 0, x * F.log(x / n)).otherwise(0.0) for x in (w, n - w))

    strength = F.round(2 * (fit("before") + fit("after") - fit("all")), 6) + 0.0
    best = (sums.withColumn("strength", F.greatest(strength, F.lit(0.0))).groupBy("store_key", "splits")
            .agg(F.min_by(F.struct("month", "strength", *[f"{c}_{p}" for c in ("reviews", "within_one") for p in ("before", "after")]),
                          F.struct(-F.col("strength"), "month")).alias("b")))

    @F.arrow_udf("double")
    def chance(strengths: pa.Array) -> pa.Array:
        return pa.array([math.erfc(math.sqrt(x / 2)) for x in strengths.to_pylist()], pa.float64())

    return best.select("store_key", "b.month", "b.reviews_before", "b.reviews_after",
                       *[(F.col(f"b.within_one_{p}") / F.col(f"b.reviews_{p}")).alias(f"accuracy_{p}") for p in ("before", "after")],
                       "b.strength", F.round(F.least(chance("b.strength") * F.col("splits"), F.lit(1.0)), 6).alias("p_value"))


def recommended_count(src: DataFrame) -> DataFrame:
    """Distinct ids with and without an extreme row."""
    s = _source_counts(src).groupBy("id").agg(F.max("x").alias("x"))
    return s.agg(F.count_if(F.col("x")).alias("with_extreme"),
                 F.count_if(~F.col("x")).alias("without_extreme"))


def total_reviews_approx(src: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct review ids; one pass, fixed
    memory, no shuffle of ids."""
    return src.agg(F.approx_count_distinct("survey_response_id", rsd).cast("long")
                   .alias("approx_reviews"))


# Reference SQL (DuckDB) of the metrics jobs.
_JOINED_ROWS = """
joined AS (
  SELECT coalesce(s.overall_sentiment_score, 0) AS o,
         coalesce(e.human_eval_overall_sentiment_score, 0) AS h
  FROM sentiment_rows s JOIN evaluations e ON s.survey_response_id = e.survey_response_id
)"""

METRICS_OVERVIEW_SQL = """
WITH """ + _JOINED_ROWS + """,
t AS (SELECT count(DISTINCT survey_response_id) AS total_reviews,
             count(DISTINCT survey_response_id) FILTER (WHERE category_sentiment_score < -0.5
               OR category_sentiment_score > 0.5 OR subcategory_sentiment_score < -0.5
               OR subcategory_sentiment_score > 0.5) AS recommended_reviews
      FROM sentiment_rows),
c AS (SELECT count(DISTINCT survey_response_id) AS completed_total FROM evaluations),
j AS (SELECT count(*) AS joined_rows,
             count(*) FILTER (WHERE abs(o - h) <= 1) AS accurate_rows,
             count(*) FILTER (WHERE o <> h) AS changed_rows FROM joined)
SELECT total_reviews, least(20, total_reviews) AS total_random_sample, completed_total,
  recommended_reviews, joined_rows, accurate_rows, changed_rows,
  CASE WHEN joined_rows > 0 THEN accurate_rows / joined_rows ELSE 0.0 END AS average_accuracy_raw,
  CASE WHEN completed_total > 0 THEN changed_rows / completed_total ELSE 0.0 END AS corrections_per_review_raw,
  round_even(CASE WHEN joined_rows > 0 THEN accurate_rows / joined_rows ELSE 0.0 END, 2) AS average_accuracy,
  round_even(CASE WHEN completed_total > 0 THEN changed_rows / completed_total ELSE 0.0 END, 1) AS corrections_per_review
FROM t, c, j
"""

_REVIEW_PAIRS = """
cur AS (
  SELECT DISTINCT ON (survey_response_id) * FROM evaluations WHERE survey_response_id IS NOT NULL
  ORDER BY survey_response_id, updated_at DESC, evaluation_hash_key DESC, created_at DESC
), pairs AS (
  SELECT f.response_id, f.store_key, f.visit_datetime, coalesce(f.overall_sentiment_score, 0) AS o,
         coalesce(c.human_eval_overall_sentiment_score, 0) AS h
  FROM folded f JOIN cur c ON c.survey_response_id = f.response_id
)"""

AGREEMENT_METRICS_SQL = """
WITH """ + FO.FOLDED_CTE + """, """ + _JOINED_ROWS + """, """ + _REVIEW_PAIRS + """,
r AS (SELECT count(*) AS row_total, count(*) FILTER (WHERE abs(o - h) <= 1) AS row_within_one,
             count(*) FILTER (WHERE o <> h) AS row_changed FROM joined),
v AS (SELECT count(*) AS review_total, count(*) FILTER (WHERE abs(o - h) <= 1) AS review_within_one,
             count(*) FILTER (WHERE o <> h) AS review_changed FROM pairs)
SELECT row_total, row_within_one, row_changed,
  CASE WHEN row_total > 0 THEN row_within_one / row_total ELSE 0.0 END AS row_accuracy,
  review_total, review_within_one, review_changed,
  CASE WHEN review_total > 0 THEN review_within_one / review_total ELSE 0.0 END AS review_accuracy
FROM r, v
"""

STORE_MONTH_AGREEMENT_SQL = """
WITH """ + FO.FOLDED_CTE + """, """ + _REVIEW_PAIRS + """
SELECT store_key, CAST(date_trunc('month', timezone('UTC', visit_datetime)) AS DATE) AS month,
  count(*) AS reviews, count(*) FILTER (WHERE abs(o - h) <= 1) AS within_one,
  count(*) FILTER (WHERE o <> h) AS changed,
  count(*) FILTER (WHERE abs(o - h) <= 1) / count(*) AS accuracy
FROM pairs GROUP BY ALL
"""

RECOMMENDED_COUNT_SQL = """
WITH ids AS (
  SELECT survey_response_id, bool_or(coalesce(category_sentiment_score < -0.5 OR category_sentiment_score > 0.5
    OR subcategory_sentiment_score < -0.5 OR subcategory_sentiment_score > 0.5, false)) AS x
  FROM sentiment_rows WHERE survey_response_id IS NOT NULL GROUP BY 1)
SELECT count(*) FILTER (WHERE x) AS with_extreme, count(*) FILTER (WHERE NOT x) AS without_extreme FROM ids
"""


def backlog_by_store(src: DataFrame, ev: DataFrame) -> DataFrame:
    """Per store: folded reviews still waiting for a person, reviews
    already evaluated, and the evaluated share.  Stores are skewed (one
    may hold a large share of all rows); the fold and the count are both
    partial-aggregated before their shuffles."""
    rv = FO.review_headers(src).select("response_id", "store_key")
    done = (ev.select(F.col("survey_response_id").alias("response_id"))
            .where(F.col("response_id").isNotNull()).distinct().withColumn("_done", F.lit(True)))
    j = rv.join(done, "response_id", "left")
    g = j.groupBy("store_key").agg(
        F.count_if(F.col("_done").isNull()).alias("pending_reviews"),
        F.count_if(F.col("_done").isNotNull()).alias("evaluated_reviews"))
    return g.withColumn("evaluated_share", _ratio(F.col("evaluated_reviews"),
                                                  F.col("pending_reviews") + F.col("evaluated_reviews")))


def decision_mix_daily(decisions: DataFrame) -> DataFrame:
    """Decisions delivered per UTC day and decision value (as delivered,
    each decision id once), for watching reviewer throughput."""
    d = decisions.dropDuplicates(["decision_id"])
    return (d.groupBy(F.to_date(TM.utc_wall(F.col("decided_at"))).alias("day"), "decision")
            .agg(F.count(F.lit(1)).alias("n_decisions"),
                 F.coalesce(F.sum("corrections_made"), F.lit(0)).alias("corrections")))


BACKLOG_BY_STORE_SQL = "WITH " + FO.FOLDED_CTE + """
SELECT store_key,
  count(*) FILTER (WHERE response_id NOT IN (SELECT survey_response_id FROM evaluations
                                             WHERE survey_response_id IS NOT NULL)) AS pending_reviews,
  count(*) FILTER (WHERE response_id IN (SELECT survey_response_id FROM evaluations)) AS evaluated_reviews,
  count(*) FILTER (WHERE response_id IN (SELECT survey_response_id FROM evaluations)) / count(*)
    AS evaluated_share
FROM folded GROUP BY store_key
"""

DECISION_MIX_DAILY_SQL = """
SELECT CAST(timezone('UTC', decided_at) AS DATE) AS day, decision, count(*) AS n_decisions,
  coalesce(sum(corrections_made), 0) AS corrections
FROM (SELECT DISTINCT ON (decision_id) * FROM decisions) GROUP BY ALL
"""


def total_reviews(src: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null review ids of the source (exact, or HyperLogLog++
    when ``approximate``)."""
    if approximate:
        return total_reviews_approx(src, rsd).withColumnRenamed("approx_reviews", "total_reviews")
    return src.agg(F.countDistinct("survey_response_id").alias("total_reviews"))


def completed_total(ev: DataFrame) -> DataFrame:
    """Distinct review ids with an evaluation (all time)."""
    return ev.agg(F.countDistinct("survey_response_id").alias("completed_total"))


TOTAL_REVIEWS_SQL = "SELECT count(DISTINCT survey_response_id) AS total_reviews FROM sentiment_rows"
COMPLETED_TOTAL_SQL = "SELECT count(DISTINCT survey_response_id) AS completed_total FROM evaluations"
