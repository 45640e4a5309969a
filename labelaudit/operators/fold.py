"""Folding flattened model rows into one review record per response id.

The source table has one row per (review, category, subcategory) as the
model scored it, header fields repeated on every row.  A folded review
keeps the header of its first row and the ordered array of its *kept*
entries (rows whose category and subcategory are both non-empty).

Order of rows inside a review: ascending (category, subcategory, category
score, subcategory score, category label, subcategory label), nulls first.

Plan shape: one aggregation keyed by response id.  The header comes from
a ``min_by`` over the row order and the entries from a set of the kept
rows (exact copies share a row hash and collapse inside the set), so the
fold costs a single shuffle of the projected columns; jobs that need no
entries use :func:`review_headers`, which gathers no rows at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions.text import non_empty

ORDER_COLUMNS = ("comment_category", "comment_subcategory",
                 "category_sentiment_score", "subcategory_sentiment_score",
                 "category_sentiment_label", "subcategory_sentiment_label")
HEADER_COLUMNS = ("question_label", "question_response", "response_relevancy",
                  "is_profanity_rewritten_flag", "rewritten_question_response",
                  "overall_sentiment_label", "overall_sentiment_score",
                  "store_key", "visit_datetime")

FOLDED_COLUMNS = ("response_id", "question_label", "question_response",
                  "response_relevancy", "profane", "rewritten_comment",
                  "overall_sentiment_label", "overall_sentiment_score",
                  "store_key", "visit_datetime", "category_sentiments",
                  "n_entries")

REJECT_REASONS = ("null_label", "null_text", "null_relevancy",
                  "null_entry_value")


def is_kept_row(category, subcategory):
    """A row contributes an entry when both names are non-empty."""
    return non_empty(category) & non_empty(subcategory)


def _to_entry(r):
    return F.struct(
        r["comment_category"].alias("category"),
        r["category_sentiment_label"].alias("category_sentiment_label"),
        r["category_sentiment_score"].alias("category_sentiment_score"),
        r["comment_subcategory"].alias("subcategory"),
        r["subcategory_sentiment_label"].alias("subcategory_sentiment_label"),
        r["subcategory_sentiment_score"].alias("subcategory_sentiment_score"))


def fold_with_reasons(src: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every review id with its folded record and a reject reason (null
    when the review folds cleanly).

    One aggregation per review id: the header is the ``min_by`` of the row
    order (combined map-side), the entries are the set of distinct kept
    rows (exact copies share a row hash and collapse), sorted by the row
    order.  ``ids`` (a one-column DataFrame of ``response_id``) restricts
    the fold to those reviews with a semi join before the aggregation.
    """
    rows = src.where(F.col("survey_response_id").isNotNull())
    if ids is not None:
        rows = rows.join(
            ids.select(F.col("response_id").alias("survey_response_id")),
            "survey_response_id", "left_semi")
    kept = is_kept_row(F.col("comment_category"), F.col("comment_subcategory"))
    null_value = (F.col("category_sentiment_label").isNull() | F.col("subcategory_sentiment_label").isNull()
                  | F.col("category_sentiment_score").isNull() | F.col("subcategory_sentiment_score").isNull())
    order = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col("guest_sentiment_score_hash_key"))
    header = F.struct(*[F.col(c) for c in HEADER_COLUMNS])
    grouped = rows.groupBy(F.col("survey_response_id").alias("response_id")).agg(
        F.min_by(header, order).alias("h"),
        F.array_sort(F.collect_set(F.when(kept, order))).alias("_kept"),
        F.bool_or(kept & null_value).alias("_bad"))
    h = F.col("h")
    reason = (F.when(h["question_label"].isNull(), F.lit("null_label"))
              .when(h["question_response"].isNull(), F.lit("null_text"))
              .when(h["response_relevancy"].isNull(), F.lit("null_relevancy"))
              .when(F.col("_bad"), F.lit("null_entry_value")))
    entries = F.transform("_kept", _to_entry)
    return grouped.select(
        "response_id",
        h["question_label"].alias("question_label"),
        h["question_response"].alias("question_response"),
        h["response_relevancy"].alias("response_relevancy"),
        F.coalesce(h["is_profanity_rewritten_flag"], F.lit(False)).alias("profane"),
        F.coalesce(h["rewritten_question_response"], F.lit("")).alias("rewritten_comment"),
        h["overall_sentiment_label"].alias("overall_sentiment_label"),
        h["overall_sentiment_score"].alias("overall_sentiment_score"),
        h["store_key"].alias("store_key"),
        h["visit_datetime"].alias("visit_datetime"),
        entries.alias("category_sentiments"),
        F.size(entries).alias("n_entries"),
        reason.alias("reason"))


HEADER_OUTPUT = ("response_id", "question_label", "question_response", "response_relevancy",
                 "profane", "rewritten_comment", "overall_sentiment_label",
                 "overall_sentiment_score", "store_key", "visit_datetime", "n_entries",
                 "flagged")


def headers_with_reasons(src: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Like :func:`fold_with_reasons` without the entry array: header
    fields, entry and row counts, and the reject reason of every review.

    Built only from aggregates that combine map-side (``min_by`` over the
    row order, ``bool_or``, distinct counts), so no review's rows are ever
    gathered in one place; jobs that need no entries use this.
    """
    rows = src.where(F.col("survey_response_id").isNotNull())
    if ids is not None:
        rows = rows.join(
            ids.select(F.col("response_id").alias("survey_response_id")),
            "survey_response_id", "left_semi")
    kept = is_kept_row(F.col("comment_category"), F.col("comment_subcategory"))
    null_value = (F.col("category_sentiment_label").isNull() | F.col("subcategory_sentiment_label").isNull()
                  | F.col("category_sentiment_score").isNull() | F.col("subcategory_sentiment_score").isNull())
    order = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col("guest_sentiment_score_hash_key"))
    header = F.struct(*[F.col(c) for c in HEADER_COLUMNS])
    g = rows.groupBy(F.col("survey_response_id").alias("response_id")).agg(
        F.min_by(header, order).alias("h"),
        F.bool_or(kept & null_value).alias("_bad"),
        F.count_distinct(F.col("guest_sentiment_score_hash_key")).alias("n_rows"),
        F.count_distinct(F.when(kept, F.col("guest_sentiment_score_hash_key"))).alias("_kept"),
        F.bool_or(kept & ((F.abs("category_sentiment_score") > 0.5)
                          | (F.abs("subcategory_sentiment_score") > 0.5))).alias("_flag"))
    h = F.col("h")
    reason = (F.when(h["question_label"].isNull(), F.lit("null_label"))
              .when(h["question_response"].isNull(), F.lit("null_text"))
              .when(h["response_relevancy"].isNull(), F.lit("null_relevancy"))
              .when(F.col("_bad"), F.lit("null_entry_value")))
    return g.select(
        "response_id",
        h["question_label"].alias("question_label"),
        h["question_response"].alias("question_response"),
        h["response_relevancy"].alias("response_relevancy"),
        F.coalesce(h["is_profanity_rewritten_flag"], F.lit(False)).alias("profane"),
        F.coalesce(h["rewritten_question_response"], F.lit("")).alias("rewritten_comment"),
        h["overall_sentiment_label"].alias("overall_sentiment_label"),
        h["overall_sentiment_score"].alias("overall_sentiment_score"),
        h["store_key"].alias("store_key"),
        h["visit_datetime"].alias("visit_datetime"),
        F.col("_kept").cast("int").alias("n_entries"),
        F.coalesce(F.col("_flag"), F.lit(False)).alias("flagged"),
        "n_rows", reason.alias("reason"))


def review_headers(src: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Header fields, entry count and extreme-score flag (some entry with
    an absolute score above 0.5) of every review that folds cleanly (the
    same reviews as :func:`fold_reviews`, without entries)."""
    return (headers_with_reasons(src, ids).where(F.col("reason").isNull())
            .select(*HEADER_OUTPUT))


def fold_reviews(src: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One record per review that folds cleanly (see module doc)."""
    return (fold_with_reasons(src, ids).where(F.col("reason").isNull())
            .select(*FOLDED_COLUMNS))


def rejected_reviews(src: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Reviews that cannot be folded, with the first reason that applies
    and their number of distinct rows."""
    return (headers_with_reasons(src, ids).where(F.col("reason").isNotNull())
            .select("response_id", "reason", "n_rows"))


def explode_entries(rv: DataFrame, *keep: str) -> DataFrame:
    """One row per entry of each folded review, with its 1-based position."""
    return rv.select("response_id", *keep,
                     F.posexplode("category_sentiments").alias("pos", "entry")
                     ).withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


# Reference SQL (DuckDB) of the fold, as a CTE named ``folded`` (clean
# reviews) preceded by ``ordered_rows`` (distinct rows with their order
# and kept flag) and ``review_groups`` (entries and checks per review).
FOLDED_CTE = """
ordered_rows AS (
  SELECT *,
    row_number() OVER (PARTITION BY survey_response_id ORDER BY
      comment_category NULLS FIRST, comment_subcategory NULLS FIRST,
      category_sentiment_score NULLS FIRST, subcategory_sentiment_score NULLS FIRST,
      category_sentiment_label NULLS FIRST, subcategory_sentiment_label NULLS FIRST,
      guest_sentiment_score_hash_key) AS rn,
    coalesce(comment_category, '') <> '' AND coalesce(comment_subcategory, '') <> '' AS kept
  FROM (SELECT DISTINCT ON (guest_sentiment_score_hash_key) * FROM sentiment_rows
        WHERE survey_response_id IS NOT NULL)
), review_groups AS (
  SELECT survey_response_id,
    list({'category': comment_category,
          'category_sentiment_label': category_sentiment_label,
          'category_sentiment_score': category_sentiment_score,
          'subcategory': comment_subcategory,
          'subcategory_sentiment_label': subcategory_sentiment_label,
          'subcategory_sentiment_score': subcategory_sentiment_score} ORDER BY rn)
      FILTER (WHERE kept) AS cs,
    count(*) AS n_rows,
    bool_or(kept AND (category_sentiment_label IS NULL OR subcategory_sentiment_label IS NULL
      OR category_sentiment_score IS NULL OR subcategory_sentiment_score IS NULL)) AS bad
  FROM ordered_rows GROUP BY survey_response_id
), folded_all AS (
  SELECT o.survey_response_id AS response_id, o.question_label, o.question_response,
    o.response_relevancy, coalesce(o.is_profanity_rewritten_flag, false) AS profane,
    coalesce(o.rewritten_question_response, '') AS rewritten_comment,
    o.overall_sentiment_label, o.overall_sentiment_score, o.store_key, o.visit_datetime,
    coalesce(g.cs, []) AS category_sentiments, len(coalesce(g.cs, [])) AS n_entries,
    g.n_rows,
    CASE WHEN o.question_label IS NULL THEN 'null_label'
         WHEN o.question_response IS NULL THEN 'null_text'
         WHEN o.response_relevancy IS NULL THEN 'null_relevancy'
         WHEN g.bad THEN 'null_entry_value' END AS reason
  FROM ordered_rows o JOIN review_groups g USING (survey_response_id)
  WHERE o.rn = 1
), folded AS (
  SELECT * EXCLUDE (n_rows, reason) FROM folded_all WHERE reason IS NULL
)"""

FOLD_REVIEWS_SQL = "WITH " + FOLDED_CTE + "\nSELECT * FROM folded"

REJECTED_REVIEWS_SQL = ("WITH " + FOLDED_CTE +
                        "\nSELECT response_id, reason, n_rows FROM folded_all WHERE reason IS NOT NULL")
