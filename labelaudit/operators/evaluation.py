"""The evaluation table: its current rows, the current view of every
review, and per-evaluation checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit import schemas
from labelaudit.functions import entries as E
from labelaudit.functions import labels as LB
from labelaudit.operators import fold as FO
from labelaudit.operators.recommend import active
from labelaudit.sources.tables import completed_rows


def evaluations_current(ev: DataFrame, columns=None) -> DataFrame:
    """One row per review id: the most recently updated one (ties: greatest
    hash key, then latest created_at).  Rows without an id are dropped.
    ``columns`` limits the output (and so the columns read) to those named
    besides the id.

    A ``max_by`` aggregation rather than a window, so that partial
    aggregation shrinks a hot id before the shuffle.
    """
    cols = ev.columns if columns is None else ["survey_response_id", *[c for c in columns
                                                                       if c != "survey_response_id"]]
    order = F.struct("updated_at", "evaluation_hash_key", "created_at")
    return (ev.where(F.col("survey_response_id").isNotNull())
            .groupBy("survey_response_id")
            .agg(F.max_by(F.struct(*cols), order).alias("_r"))
            .select(*[F.col("_r")[c].alias(c) for c in cols]))


def review_state(src: DataFrame, ev: DataFrame, ids: DataFrame | None = None,
                 rv: DataFrame | None = None, with_entries: bool = True) -> DataFrame:
    """Current labels of every review: the latest human evaluation where
    one exists (``completed``), else the model's folded labels
    (``pending``).  Evaluation-only ids are included.  ``ids`` limits the
    work to those reviews; ``rv`` passes an already folded source.
    Without ``with_entries`` only the entry count is given, and the source
    is read through the header-only fold."""
    if rv is None:
        rv = FO.fold_reviews(src, ids) if with_entries else FO.review_headers(src, ids)
    cur = evaluations_current(ev, (
        "question_label", "question_response", "human_eval_profane", "human_eval_irrelevant",
        "human_eval_rewritten_comment", "human_eval_overall_sentiment_label",
        "human_eval_overall_sentiment_score", "human_eval_category_sentiments"))
    if ids is not None:
        cur = cur.join(ids.select(F.col("response_id").alias("survey_response_id")),
                       "survey_response_id", "left_semi")
    cur = E.with_parsed_entries(cur, "human_eval_category_sentiments", "_human")
    human = F.col("_human.entries")
    e = cur.select(
        F.col("survey_response_id").alias("response_id"),
        F.col("question_label").alias("e_label"),
        F.col("question_response").alias("e_text"),
        F.coalesce("human_eval_profane", F.lit(False)).alias("e_profane"),
        F.coalesce("human_eval_irrelevant", F.lit(False)).alias("e_irrelevant"),
        F.col("human_eval_rewritten_comment").alias("e_rewrite"),
        F.col("human_eval_overall_sentiment_label").alias("e_olabel"),
        F.col("human_eval_overall_sentiment_score").alias("e_oscore"),
        human.alias("e_entries"),
        F.lit(True).alias("_evaluated"))
    j = rv.join(e, "response_id", "full_outer")
    done = F.coalesce(F.col("_evaluated"), F.lit(False))

    def pick(ev_col, src_col):
        return F.when(done, F.col(ev_col)).otherwise(src_col)

    return j.select(
        "response_id",
        F.when(done, F.lit("completed")).otherwise(F.lit("pending")).alias("validation_status"),
        pick("e_label", F.col("question_label")).alias("question_label"),
        pick("e_text", F.col("question_response")).alias("question_response"),
        F.coalesce(pick("e_profane", F.col("profane")), F.lit(False)).alias("profane"),
        F.coalesce(pick("e_irrelevant", LB.is_irrelevant(F.col("response_relevancy"))),
                   F.lit(False)).alias("irrelevant"),
        pick("e_rewrite", F.col("rewritten_comment")).alias("rewritten_comment"),
        pick("e_olabel", F.col("overall_sentiment_label")).alias("overall_sentiment_label"),
        pick("e_oscore", F.col("overall_sentiment_score")).alias("overall_sentiment_score"),
        *([pick("e_entries", F.col("category_sentiments")).alias("category_sentiments")]
          if with_entries else []),
        F.when(done, F.size("e_entries")).otherwise(F.col("n_entries")).cast("int").alias("n_entries"))


def review_detail(src: DataFrame, ev: DataFrame) -> DataFrame:
    """The review page of every review (see :func:`review_state`)."""
    return review_state(src, ev, with_entries=False).select(
        "response_id", "validation_status", "question_response", "profane",
        "irrelevant", "rewritten_comment", "overall_sentiment_label",
        "overall_sentiment_score", "n_entries")


def completed_page(ev: DataFrame, n: int = 20, offset: int = 0) -> DataFrame:
    """Evaluated rows newest first, renamed to review fields; duplicated ids
    stay separate rows.  Planned as a bounded top-(offset+n)."""
    ordered = ev.orderBy(F.col("created_at").desc(),
                         F.col("survey_response_id").asc_nulls_last(),
                         F.col("evaluation_hash_key").asc_nulls_last())
    if offset:
        ordered = ordered.offset(offset)
    return completed_rows(ordered.limit(n))


def reviews_by_status(src: DataFrame, ev: DataFrame, rec: DataFrame,
                      status: str) -> DataFrame:
    """Review ids listed under a status tab (no paging)."""
    ev_ids = (ev.select(F.col("survey_response_id").alias("response_id"))
              .where(F.col("response_id").isNotNull()))
    if status == "completed":
        ids = ev_ids.distinct()
    else:
        folded = FO.review_headers(src).select("response_id")
        if status == "random_sample":
            ids = folded.join(ev_ids, "response_id", "left_anti")
        elif status == "recommended":
            active = (rec.where(F.col("is_active"))
                      .select(F.col("recommended_review_id").alias("response_id")))
            ids = folded.join(active, "response_id", "left_semi")
        else:
            ids = folded
    return ids.select("response_id", F.lit(status).alias("status"))


def correction_count(ev: DataFrame) -> DataFrame:
    """How many of irrelevant, profane and rewritten comment people changed
    (0..3) per current evaluation."""
    cur = evaluations_current(ev, ("human_eval_irrelevant", "machine_eval_irrelevant",
                                   "human_eval_profane", "machine_eval_profane",
                                   "human_eval_rewritten_comment", "machine_eval_rewritten_comment"))

    def changed(a, b):
        return (~F.col(a).eqNullSafe(F.col(b))).cast("int")

    rewrite_changed = (F.coalesce("human_eval_rewritten_comment", F.lit(""))
                       != F.coalesce("machine_eval_rewritten_comment", F.lit(""))).cast("int")
    return cur.select(
        F.col("survey_response_id").alias("response_id"),
        (changed("human_eval_irrelevant", "machine_eval_irrelevant")
         + changed("human_eval_profane", "machine_eval_profane")
         + rewrite_changed).cast("int").alias("corrections"))


def relevancy_label_check(ev: DataFrame) -> DataFrame:
    """Relevancy label derived from the human flags, and whether it equals
    the stored relevancy."""
    cur = evaluations_current(ev, ("human_eval_irrelevant", "human_eval_profane", "response_relevancy"))
    label = LB.relevancy_label(F.col("human_eval_irrelevant"), F.col("human_eval_profane"))
    return cur.select(
        F.col("survey_response_id").alias("response_id"),
        label.alias("label"),
        F.coalesce(label == F.col("response_relevancy"), F.lit(False)).alias("matches_stored"))


def score_label_check(ev: DataFrame) -> DataFrame:
    """Label of the human overall score, and whether it equals the stored
    human label."""
    cur = evaluations_current(ev, ("human_eval_overall_sentiment_score",
                                   "human_eval_overall_sentiment_label"))
    label = LB.score_label(F.col("human_eval_overall_sentiment_score"))
    return cur.select(
        F.col("survey_response_id").alias("response_id"),
        label.alias("label"),
        F.coalesce(label == F.col("human_eval_overall_sentiment_label"),
                   F.lit(False)).alias("matches_stored"))


def label_confusion(ev: DataFrame) -> DataFrame:
    """Reviews per (model label, human label) pair; null is its own value."""
    return (evaluations_current(ev, ("machine_eval_overall_sentiment_label",
                                     "human_eval_overall_sentiment_label"))
            .groupBy(F.col("machine_eval_overall_sentiment_label").alias("machine_label"),
                     F.col("human_eval_overall_sentiment_label").alias("human_label"))
            .agg(F.count(F.lit(1)).alias("n_reviews")))


def category_json_parse(ev: DataFrame) -> DataFrame:
    """Stored human entry JSON of each current evaluation parsed into typed
    entries with a status (ok, empty or rejected)."""
    cur = E.with_parsed_entries(evaluations_current(ev, ("human_eval_category_sentiments",)),
                                "human_eval_category_sentiments", "_p")
    p = F.col("_p")
    return cur.select(
        F.col("survey_response_id").alias("response_id"),
        p["status"].alias("status"),
        F.size(p["entries"]).alias("n_entries"),
        p["entries"].alias("entries"))


RECORD_COLUMNS = ("response_id", "question_label", "question_response", "profane", "irrelevant", "rewritten_comment",
                  "overall_sentiment_label", "overall_sentiment_score", "store_key", "visit_datetime", "category_sentiments")


def review_records(src: DataFrame, ev: DataFrame, rec: DataFrame, status: str | None = None) -> DataFrame:
    """Full review records behind the status tabs (of all, or of ``status``):
    ``random_sample`` has the reviews without an evaluation, ``recommended`` those
    actively recommended, and ``completed`` the latest evaluation of each review."""
    if status is not None and status not in schemas.REVIEW_STATUSES:
        raise ValueError(f"status must be one of {schemas.REVIEW_STATUSES}, not {status!r}")
    folded = (FO.fold_reviews(src).withColumn("irrelevant", LB.is_irrelevant(F.col("response_relevancy")))
              .select(*RECORD_COLUMNS))
    evaluated = ev.select(F.col("survey_response_id").alias("response_id")).where("response_id is not null")
    recommended = active(rec).select(F.col("recommended_review_id").alias("response_id"))
    current = E.with_parsed_entries(evaluations_current(ev), "human_eval_category_sentiments", "_p")
    completed = current.where((F.col("_p.status") != E.REJECTED) & F.col("question_label").isNotNull()
                              & F.col("question_response").isNotNull())
    by_status = {
        "random_sample": folded.join(evaluated, "response_id", "left_anti"),
        "recommended": folded.join(recommended, "response_id", "left_semi"),
        "completed": completed.select(
            F.col("survey_response_id").alias("response_id"), "question_label", "question_response",
            F.coalesce("human_eval_profane", F.lit(False)).alias("profane"),
            F.coalesce("human_eval_irrelevant", F.lit(False)).alias("irrelevant"),
            F.col("human_eval_rewritten_comment").alias("rewritten_comment"),
            F.col("human_eval_overall_sentiment_label").alias("overall_sentiment_label"),
            F.col("human_eval_overall_sentiment_score").alias("overall_sentiment_score"),
            "store_key", "visit_datetime", F.col("_p.entries").alias("category_sentiments")),
    }
    chosen = [df.select(F.lit(s).alias("status"), *RECORD_COLUMNS) for s, df in by_status.items() if status in (None, s)]
    return reduce(DataFrame.unionByName, chosen)


# Reference SQL (DuckDB) of the evaluation jobs.
EVALUATIONS_CURRENT_SQL = """
SELECT DISTINCT ON (survey_response_id) * FROM evaluations WHERE survey_response_id IS NOT NULL
ORDER BY survey_response_id, updated_at DESC, evaluation_hash_key DESC, created_at DESC
"""

COMPLETED_PAGE_SQL = """
SELECT survey_response_id AS response_id, human_eval_profane AS profane,
  human_eval_rewritten_comment AS rewritten_comment, human_eval_irrelevant AS irrelevant,
  human_eval_overall_sentiment_label AS overall_sentiment_label,
  human_eval_overall_sentiment_score AS overall_sentiment_score,
  human_eval_category_sentiments AS category_sentiments_json, created_at, updated_at
FROM evaluations
ORDER BY created_at DESC, survey_response_id ASC NULLS LAST, evaluation_hash_key ASC NULLS LAST
LIMIT 20 OFFSET 0
"""

CORRECTION_COUNT_SQL = """
SELECT survey_response_id AS response_id,
  CAST((human_eval_irrelevant IS DISTINCT FROM machine_eval_irrelevant)::INT
     + (human_eval_profane IS DISTINCT FROM machine_eval_profane)::INT
     + (coalesce(human_eval_rewritten_comment, '') <> coalesce(machine_eval_rewritten_comment, ''))::INT
     AS INT) AS corrections
FROM (""" + EVALUATIONS_CURRENT_SQL + """)
"""

RELEVANCY_LABEL_SQL = """
SELECT survey_response_id AS response_id, label, coalesce(label = response_relevancy, false) AS matches_stored
FROM (SELECT *, CASE WHEN coalesce(human_eval_irrelevant, false) THEN 'nonsense or irrelevant'
                     WHEN coalesce(human_eval_profane, false) THEN 'profane but useful'
                     ELSE 'useful' END AS label
      FROM (""" + EVALUATIONS_CURRENT_SQL + """))
"""

SCORE_LABEL_SQL = """
SELECT survey_response_id AS response_id, label,
  coalesce(label = human_eval_overall_sentiment_label, false) AS matches_stored
FROM (SELECT *, CASE WHEN s IS NULL THEN NULL WHEN floor(s + 0.5) >= 4 THEN 'Positive'
                     WHEN floor(s + 0.5) <= 2 THEN 'Negative' ELSE 'Neutral' END AS label
      FROM (SELECT *, CAST(human_eval_overall_sentiment_score AS DOUBLE) AS s
            FROM (""" + EVALUATIONS_CURRENT_SQL + """)))
"""

LABEL_CONFUSION_SQL = """
SELECT machine_eval_overall_sentiment_label AS machine_label,
  human_eval_overall_sentiment_label AS human_label, count(*) AS n_reviews
FROM (""" + EVALUATIONS_CURRENT_SQL + """) GROUP BY ALL
"""
