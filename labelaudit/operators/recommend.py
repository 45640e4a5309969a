"""Stored similar-review recommendations: groups, pages, repair and the
replacement of a source's active set after a correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from labelaudit import schemas
from labelaudit.functions import labels as LB
from labelaudit.functions.once import rank_within
from labelaudit.functions.text import snippet
from labelaudit.operators import fold as FO


def active(rec: DataFrame) -> DataFrame:
    return rec.where(F.coalesce(F.col("is_active"), F.lit(False)))


def recommendation_groups(rec: DataFrame) -> DataFrame:
    """Active rows per (source, source text): newest time and row count."""
    return (active(rec).groupBy("source_review_id", "source_review_text")
            .agg(F.max("recommendation_timestamp").alias("latest_ts"),
                 F.count(F.lit(1)).alias("n_rows")))


def latest_groups(groups: DataFrame, m: int = 5) -> DataFrame:
    """The ``m`` newest groups with their position 1..m (a bounded top-m;
    the position window only sees those m rows)."""
    top = groups.orderBy(F.col("latest_ts").desc(),
                         F.col("source_review_id").asc_nulls_first(),
                         F.col("source_review_text").asc_nulls_first()).limit(m)
    w = Window.orderBy(F.col("latest_ts").desc(), F.col("source_review_id").asc_nulls_first(),
                       F.col("source_review_text").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "source_review_id", "source_review_text", "latest_ts", "n_rows")


def recommendations_for_source(rec: DataFrame, src: DataFrame) -> DataFrame:
    """Per source, its active recommended reviews that still fold cleanly,
    best similarity first.  Only the recommended ids are read from the
    source (header-only fold), and the ranking stays balanced even when
    one source holds a large share of all recommendations."""
    a = active(rec)
    best = (a.groupBy("source_review_id", "recommended_review_id")
            .agg(F.max("similarity_score").alias("similarity_score")))
    ids = best.select(F.col("recommended_review_id").alias("response_id")).distinct()
    rv = FO.review_headers(src, ids).select(
        F.col("response_id").alias("recommended_review_id"), "question_response",
        LB.is_not_useful(F.col("response_relevancy")).alias("is_not_useful"))
    j = best.join(rv, "recommended_review_id")
    ranked = rank_within(j, "source_review_id",
                         [F.col("similarity_score").desc(), F.col("recommended_review_id").asc()])
    return ranked.select("source_review_id", "recommended_review_id", "similarity_score", "rank",
                         "question_response", "is_not_useful")


def recommended_page(groups_top: DataFrame, for_source: DataFrame, n: int = 20,
                     offset: int = 0) -> DataFrame:
    """One flat page over the newest groups' recommendations, in group
    position then rank order."""
    j = groups_top.select("position", "source_review_id").join(for_source, "source_review_id")
    ordered = j.orderBy("position", "rank")
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(n).select(
        "position", "source_review_id", F.col("recommended_review_id").alias("response_id"),
        "rank", "similarity_score", F.lit("recommended").alias("status"))


def recommendation_groups_nested(groups: DataFrame, for_source: DataFrame) -> DataFrame:
    """Each active group with its surviving recommended reviews nested in
    rank order (empty when none survive), and a 200-character snippet."""
    items = (for_source.groupBy("source_review_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "recommended_review_id", "similarity_score",
                                             "question_response"))).alias("_items")))
    j = groups.join(items, "source_review_id", "left")
    reviews = F.transform(F.coalesce("_items", F.array()),
                          lambda x: F.struct(x["recommended_review_id"].alias("recommended_review_id"),
                                             x["similarity_score"].alias("similarity_score"),
                                             x["question_response"].alias("question_response")))
    return j.select("source_review_id", "source_review_text",
                    snippet(F.col("source_review_text")).alias("snippet"), "latest_ts",
                    reviews.alias("reviews"))


def recommendation_repair(rec: DataFrame) -> DataFrame:
    """Distinct rows; per source only the active rows of its newest active
    time stay active."""
    d = rec.distinct()
    newest = (active(d).groupBy("source_review_id")
              .agg(F.max("recommendation_timestamp").alias("_newest")))
    j = d.join(newest, "source_review_id", "left")
    keep = F.col("is_active") & (F.col("recommendation_timestamp") == F.col("_newest"))
    return j.select(*[F.coalesce(keep, F.lit(False)).alias(c) if c == "is_active" else F.col(c)
                      for c in schemas.RECOMMENDATION_COLUMNS])


def replace_recommendations(rec: DataFrame, neighbours: DataFrame, index: DataFrame,
                            as_of) -> DataFrame:
    """The recommendations table after storing new neighbour sets: earlier
    rows of a source with a new non-empty set become inactive, the new rows
    are added active; everything else is unchanged (repeats included)."""
    ts = F.lit(as_of).cast("timestamp") if not isinstance(as_of, F.Column) else as_of
    texts = index.select(F.col("response_id").alias("query_id"),
                         F.col("question_response").alias("source_review_text"))
    new = neighbours.join(texts, "query_id", "left").select(
        F.col("query_id").alias("source_review_id"),
        F.col("neighbour_id").alias("recommended_review_id"),
        F.col("similarity").cast("float").alias("similarity_score"),
        ts.alias("recommendation_timestamp"), "source_review_text",
        F.lit(True).alias("is_active"))
    sources = neighbours.select(F.col("query_id").alias("source_review_id")).distinct() \
        .withColumn("_new", F.lit(True))
    old = rec.join(sources, "source_review_id", "left").select(
        *[F.when(F.col("_new"), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
          else F.col(c) for c in schemas.RECOMMENDATION_COLUMNS])
    return old.unionByName(new)


# Reference SQL (DuckDB) of the recommendation jobs (m 5, n 20, offset 0).
RECOMMENDATION_GROUPS_SQL = """
SELECT source_review_id, source_review_text, max(recommendation_timestamp) AS latest_ts, count(*) AS n_rows
FROM recommendations WHERE is_active GROUP BY ALL
"""

LATEST_GROUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY latest_ts DESC, source_review_id ASC NULLS FIRST,
         source_review_text ASC NULLS FIRST) AS INT) AS position, *
FROM (""" + RECOMMENDATION_GROUPS_SQL + """)
ORDER BY latest_ts DESC, source_review_id ASC NULLS FIRST, source_review_text ASC NULLS FIRST LIMIT 5
"""

_FOR_SOURCE = """
for_source AS (
  SELECT b.source_review_id, b.recommended_review_id, b.similarity_score,
    CAST(row_number() OVER (PARTITION BY b.source_review_id
         ORDER BY b.similarity_score DESC, b.recommended_review_id) AS INT) AS rank,
    f.question_response, f.response_relevancy IS DISTINCT FROM 'useful' AS is_not_useful
  FROM (SELECT source_review_id, recommended_review_id, max(similarity_score) AS similarity_score
        FROM recommendations WHERE is_active GROUP BY ALL) b
  JOIN folded f ON f.response_id = b.recommended_review_id)"""

RECOMMENDATIONS_FOR_SOURCE_SQL = "WITH " + FO.FOLDED_CTE + ", " + _FOR_SOURCE + "\nSELECT * FROM for_source"

RECOMMENDED_PAGE_SQL = "WITH " + FO.FOLDED_CTE + ", " + _FOR_SOURCE + """
SELECT g.position, g.source_review_id, s.recommended_review_id AS response_id, s.rank, s.similarity_score,
  'recommended' AS status
FROM (""" + LATEST_GROUPS_SQL + """) g JOIN for_source s USING (source_review_id)
ORDER BY g.position, s.rank LIMIT 20 OFFSET 0
"""

RECOMMENDATION_GROUPS_NESTED_SQL = "WITH " + FO.FOLDED_CTE + ", " + _FOR_SOURCE + """
SELECT g.source_review_id, g.source_review_text,
  CASE WHEN length(g.source_review_text) > 200 THEN substring(g.source_review_text, 1, 200) || '...'
       ELSE g.source_review_text END AS snippet,
  g.latest_ts,
  coalesce((SELECT list({'recommended_review_id': s.recommended_review_id,
                         'similarity_score': s.similarity_score,
                         'question_response': s.question_response} ORDER BY s.rank)
            FROM for_source s WHERE s.source_review_id = g.source_review_id), []) AS reviews
FROM (""" + RECOMMENDATION_GROUPS_SQL + """) g
"""

RECOMMENDATION_REPAIR_SQL = """
WITH d AS (SELECT DISTINCT * FROM recommendations),
n AS (SELECT source_review_id, max(recommendation_timestamp) AS newest FROM d WHERE is_active GROUP BY 1)
SELECT d.source_review_id, recommended_review_id, similarity_score, recommendation_timestamp,
  source_review_text, coalesce(is_active AND recommendation_timestamp = n.newest, false) AS is_active
FROM d LEFT JOIN n USING (source_review_id)
"""
