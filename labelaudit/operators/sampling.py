"""Which reviews still need a person, and repeatable samples of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions.once import rank_within


def source_ids(src: DataFrame) -> DataFrame:
    """Distinct non-null review ids of the flattened source."""
    return (src.select(F.col("survey_response_id").alias("response_id"))
            .where(F.col("response_id").isNotNull()).distinct())


def evaluated_ids(ev: DataFrame) -> DataFrame:
    """Non-null review ids that have an evaluation row."""
    return (ev.select(F.col("survey_response_id").alias("response_id"))
            .where(F.col("response_id").isNotNull()))


def unvalidated_reviews(src: DataFrame, ev: DataFrame) -> DataFrame:
    """Source ids without an evaluation; null evaluation ids are ignored.

    A plain anti join: Spark broadcasts the evaluated ids when they are
    small and otherwise shuffles both sides on the id.
    """
    return source_ids(src).join(evaluated_ids(ev), "response_id", "left_anti")


def unvalidated_not_in(src: DataFrame, ev: DataFrame) -> DataFrame:
    """Same as :func:`unvalidated_reviews` with SQL ``NOT IN`` semantics:
    a single null evaluation id empties the result.

    Written as an anti join plus an uncorrelated ``NOT EXISTS`` on null ids
    rather than a null-aware anti join, which Spark can only run as a
    nested loop once the evaluated side is too big to broadcast.
    """
    has_null_id = ev.where(F.col("survey_response_id").isNull()).exists()
    return unvalidated_reviews(src, ev).where(~has_null_id)


def sample_key(response_id, seed: int):
    """Repeatable pseudo-random sort key of an id for a seed; independent of
    partitioning, so any engine draws the same sample."""
    return F.md5(F.concat(response_id, F.lit(f"|{seed}")))


def random_sample(src: DataFrame, ev: DataFrame, n: int = 20, offset: int = 0,
                  seed: int = 0) -> DataFrame:
    """``n`` unevaluated ids after skipping ``offset`` in a seeded random
    order.  Pages of one seed never overlap.

    The order-by + offset + limit is planned as a per-partition top-(offset+n)
    followed by one small merge, never a global sort.
    """
    ids = unvalidated_reviews(src, ev)
    ordered = ids.orderBy(sample_key(F.col("response_id"), seed), "response_id")
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(n).select("response_id")


def queue_refresh(src: DataFrame, ev: DataFrame, finished: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """The whole review queue in :func:`random_sample`'s order, before and after
    people finish the reviews in ``finished`` (response_id): positions from 1
    and pages of ``n``, null after for a finished review.  The others keep their
    order and close the gaps, so no review moves to a later page."""
    done = finished.select("response_id").distinct().withColumn("finished", F.lit(True))
    queue = (unvalidated_reviews(src, ev).join(done, "response_id", "left")
             .select(F.lit(0).alias("queue"), "response_id", F.coalesce("finished", F.lit(False)).alias("finished"),
                     sample_key(F.col("response_id"), seed).alias("drawn")))
    before = rank_within(queue, "queue", [F.col("drawn"), F.col("response_id")], name="position_before", wide=True)
    left = rank_within(before.where("not finished"), "queue", [F.col("position_before")], name="position_after", wide=True)
    both = left.unionByName(before.where("finished"), allowMissingColumns=True)

    def page(position):
        return F.ceil(F.col(position) / n).cast("bigint")

    return both.select("response_id", "finished", "position_before", page("position_before").alias("page_before"),
                       "position_after", page("position_after").alias("page_after"))


def sample_rows(src: DataFrame, sample: DataFrame) -> DataFrame:
    """All flattened rows of the sampled ids (repeats included), renamed to
    the sixteen review columns and ordered by id, category, subcategory."""
    from labelaudit.sources.tables import review_rows

    rows = src.join(
        sample.select(F.col("response_id").alias("survey_response_id")),
        "survey_response_id", "left_semi")
    return review_rows(rows).orderBy(
        F.col("response_id").asc_nulls_first(),
        F.col("comment_category").asc_nulls_first(),
        F.col("comment_subcategory").asc_nulls_first())


# Reference SQL (DuckDB) of the sampling jobs, default parameters
# (n 20, offset 0, seed 42).
UNVALIDATED_REVIEWS_SQL = """
SELECT DISTINCT survey_response_id AS response_id FROM sentiment_rows
WHERE survey_response_id IS NOT NULL
  AND survey_response_id NOT IN (SELECT survey_response_id FROM evaluations
                                 WHERE survey_response_id IS NOT NULL)
"""

UNVALIDATED_NOT_IN_SQL = """
SELECT DISTINCT survey_response_id AS response_id FROM sentiment_rows
WHERE survey_response_id IS NOT NULL
  AND survey_response_id NOT IN (SELECT survey_response_id FROM evaluations)
"""

RANDOM_SAMPLE_SQL = """
SELECT response_id FROM (""" + UNVALIDATED_REVIEWS_SQL + """)
ORDER BY md5(response_id || '|42'), response_id LIMIT 20 OFFSET 0
"""

SAMPLE_ROWS_SQL = """
SELECT survey_response_id AS response_id, question_label, question_response, response_relevancy,
  is_profanity_rewritten_flag AS profane, rewritten_question_response AS rewritten_comment,
  overall_sentiment_label, overall_sentiment_score, comment_category, category_sentiment_label,
  category_sentiment_score, comment_subcategory, subcategory_sentiment_label,
  subcategory_sentiment_score, store_key, visit_datetime
FROM sentiment_rows WHERE survey_response_id IN (""" + RANDOM_SAMPLE_SQL + """)
"""

DISTINCT_REVIEWS_SQL = ("SELECT DISTINCT survey_response_id AS response_id FROM sentiment_rows "
                        "WHERE survey_response_id IS NOT NULL")

# Every decided review of the queue is finished (the decisions are valid ones, not skips).
QUEUE_REFRESH_SQL = """
SELECT response_id, finished, position_before, CAST(ceil(position_before / 20) AS BIGINT) AS page_before,
  position_after, CAST(ceil(position_after / 20) AS BIGINT) AS page_after
FROM (SELECT *, CASE WHEN NOT finished THEN row_number() OVER (PARTITION BY finished ORDER BY position_before) END AS position_after
      FROM (SELECT response_id, response_id IN (SELECT response_id FROM finished) AS finished,
                   row_number() OVER (ORDER BY md5(response_id || '|42'), response_id) AS position_before
            FROM (""" + UNVALIDATED_REVIEWS_SQL + """)))
"""
