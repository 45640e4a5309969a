"""What the review screens derive from a folded review: the strongest
entry, tags, bands, status, display text and editor views.

Every function takes the folded reviews (``fold_reviews`` output) and adds
columns with JVM-side expressions; nothing leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import entries as E
from labelaudit.functions import labels as LB
from labelaudit.functions import text as TX
from labelaudit.functions import time as TM
from labelaudit.operators import fold as FO

ARROW = " → "


def _top_entry(cs):
    """Entry with the greatest absolute subcategory score; a tie goes to
    the later entry (a left-to-right reduce that keeps the running entry
    only while it is strictly stronger)."""
    return F.aggregate(
        cs, cs[0],
        lambda acc, x: F.when(F.abs(acc["subcategory_sentiment_score"])
                              > F.abs(x["subcategory_sentiment_score"]), acc).otherwise(x))


def with_summary(rv: DataFrame) -> DataFrame:
    """Adds summary_name, summary_score, and the irrelevant flag."""
    irrelevant = LB.is_irrelevant(F.col("response_relevancy"))
    has = F.col("n_entries") > 0
    top = F.when(has & ~irrelevant, _top_entry(F.col("category_sentiments")))
    return rv.withColumn("_irrelevant", irrelevant).withColumn("_top", top).select(
        "*",
        F.when(F.col("_irrelevant"), F.lit("Irrelevant"))
         .when(~has, F.lit("No categories"))
         .otherwise(F.concat(F.col("_top")["category"], F.lit(ARROW),
                             F.col("_top")["subcategory"])).alias("summary_name"),
        F.col("_top")["subcategory_sentiment_score"].alias("summary_score"))


def top_sentiment(rv: DataFrame) -> DataFrame:
    """Strongest entry of each review as the queue shows it."""
    s = with_summary(rv)
    k = F.col("n_entries") - 1
    return s.select(
        "response_id", "summary_name", "summary_score",
        LB.signed_one_decimal(F.col("summary_score")).alias("score_text"),
        LB.band(F.col("summary_score")).alias("band"),
        F.when((k > 0) & ~F.col("_irrelevant"), F.concat(F.lit("+"), k.cast("string"), F.lit(" more categories")))
         .alias("more_text"))


def queue_rows(rv: DataFrame) -> DataFrame:
    """Queue-page columns of folded reviews: strongest entry, number of
    further entries and distinct category tags in first-seen order."""
    s = with_summary(rv)
    tags = F.array_distinct(F.transform("category_sentiments", lambda e: e["category"]))
    return s.select(
        "response_id", "question_response", "overall_sentiment_label",
        "overall_sentiment_score", "summary_name", "summary_score",
        F.greatest(F.col("n_entries") - 1, F.lit(0)).alias("more_categories"),
        F.when(F.col("_irrelevant"), F.array().cast("array<string>"))
         .otherwise(tags).alias("categories"))


def review_status(rv: DataFrame) -> DataFrame:
    """recommended when some entry has an extreme score, else random_sample.
    Takes folded reviews, or review headers with their ``flagged`` column."""
    if "flagged" in rv.columns:
        flagged = F.col("flagged")
    else:
        flagged = F.coalesce(F.exists("category_sentiments",
                                      lambda e: (F.abs(e["category_sentiment_score"]) > 0.5)
                                      | (F.abs(e["subcategory_sentiment_score"]) > 0.5)), F.lit(False))
    return rv.select("response_id", flagged.alias("flagged"),
                     F.when(flagged, F.lit("recommended"))
                      .otherwise(F.lit("random_sample")).alias("status"))


def status_counts(rv: DataFrame) -> DataFrame:
    return review_status(rv).groupBy("status").agg(F.count(F.lit(1)).alias("n_reviews"))


def relevancy_counts(rv: DataFrame) -> DataFrame:
    return rv.groupBy("response_relevancy").agg(F.count(F.lit(1)).alias("n_reviews"))


def relevancy_flags(rv: DataFrame) -> DataFrame:
    """Both irrelevance rules side by side."""
    r = F.col("response_relevancy")
    return rv.select("response_id", LB.is_irrelevant(r).alias("is_irrelevant"),
                     LB.is_not_useful(r).alias("is_not_useful"))


def pair_lists(rv: DataFrame) -> DataFrame:
    return rv.select("response_id", E.pair_list(F.col("category_sentiments")).alias("pairs"))


def json_roundtrip(rv: DataFrame) -> DataFrame:
    """Entries written as stored JSON, and whether parsing it back gives the
    same entries."""
    from labelaudit.functions.once import with_columns_once

    js = with_columns_once(rv, {"json_text": E.entries_to_json(F.col("category_sentiments"))})
    back = E.with_parsed_entries(js, "json_text", "_back")
    same = (F.col("_back.status") == E.OK) & (F.col("_back.entries") == F.col("category_sentiments"))
    return back.select("response_id", "json_text", "n_entries",
                       F.coalesce(same, F.lit(False)).alias("roundtrip_equal"))


def snippets(rv: DataFrame, n: int = 200) -> DataFrame:
    return rv.select("response_id", TX.snippet(F.col("question_response"), n).alias("snippet"))


def rewrite_rule(rv: DataFrame) -> DataFrame:
    """Edited flags made consistent: a rewrite only when profane and
    non-blank; no entries when irrelevant."""
    stripped = TX.strip_ws(F.col("rewritten_comment"))
    irrelevant = LB.is_irrelevant(F.col("response_relevancy"))
    return rv.select(
        "response_id",
        F.when(F.col("profane") & (F.length(stripped) > 0), stripped).alias("rewrite"),
        irrelevant.alias("irrelevant"),
        F.when(irrelevant, F.lit(0)).otherwise(F.col("n_entries")).alias("n_entries"))


def visit_text(rv: DataFrame) -> DataFrame:
    ts = F.col("visit_datetime")
    return rv.select("response_id", TM.visit_date_text(ts).alias("visit_date"),
                     TM.visit_clock_text(ts).alias("visit_clock"))


def score_bands(rv: DataFrame) -> DataFrame:
    """Band of each entry's scores around 0.5."""
    x = FO.explode_entries(rv)
    return x.select("response_id", "position",
                    LB.band(F.col("entry.category_sentiment_score"), 0.5, "neutral").alias("category_band"),
                    LB.band(F.col("entry.subcategory_sentiment_score"), 0.5, "neutral").alias("subcategory_band"))


def category_rollup(rv: DataFrame) -> DataFrame:
    """Per review and category: the first entry of the category sets the
    category score and label; repeated pairs count as subcategories."""
    x = FO.explode_entries(rv)
    first = F.min_by(F.struct("position", "entry"), F.col("position"))
    return (x.groupBy("response_id", F.col("entry.category").alias("category"))
            .agg(first.alias("_f"), F.count(F.lit(1)).cast("int").alias("n_subcategories"))
            .select("response_id", "category",
                    F.col("_f.position").alias("first_position"),
                    F.col("_f.entry.category_sentiment_score").alias("category_sentiment_score"),
                    F.col("_f.entry.category_sentiment_label").alias("category_sentiment_label"),
                    "n_subcategories"))


def taxonomy_coverage(rv: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Selected/available subcategories per review and taxonomy category."""
    tax = taxonomy.select("category", "subcategory")
    available = taxonomy.groupBy("category").agg(F.count(F.lit(1)).cast("int").alias("available"))
    x = FO.explode_entries(rv).select(
        "response_id", F.col("entry.category").alias("category"),
        F.col("entry.subcategory").alias("subcategory"))
    sel = (x.join(tax, ["category", "subcategory"], "left_semi")
           .groupBy("response_id", "category")
           .agg(F.countDistinct("subcategory").cast("int").alias("selected")))
    return (sel.join(available, "category")
            .select("response_id", "category", "selected", "available",
                    F.concat_ws("/", F.col("selected").cast("string"),
                                F.col("available").cast("string")).alias("coverage_text")))


def dashboard_sample(src: DataFrame, ev: DataFrame, n: int = 20, offset: int = 0,
                     seed: int = 0) -> DataFrame:
    """The review queue page: a seeded sample of unevaluated reviews, only
    those reviews folded (semi join before the fold), with their strongest
    entry and category tags."""
    from labelaudit.operators.sampling import random_sample

    ids = random_sample(src, ev, n, offset, seed)
    return queue_rows(FO.fold_reviews(src, ids))


def store_filter_after_page(src: DataFrame, ev: DataFrame, store_key: str,
                            n: int = 20, offset: int = 0, seed: int = 0,
                            store_first: bool = False) -> DataFrame:
    """The queue page filtered to one store *after* paging, so a page may
    come back short (as the queue page behaves).  ``store_first`` samples
    among that store's reviews instead, which fills the page when it can."""
    from labelaudit.operators.sampling import random_sample

    if store_first:
        src = src.where(F.col("store_key") == F.lit(store_key))
    ids = random_sample(src, ev, n, offset, seed)
    rv = FO.review_headers(src, ids)
    return rv.where(F.col("store_key") == F.lit(store_key)).select("response_id", "store_key")


# Reference SQL (DuckDB) of the jobs over folded reviews.
def _over_folded(select: str) -> str:
    return "WITH " + FO.FOLDED_CTE + "\n" + select


_ENTRIES = """entries AS (
  SELECT response_id, unnest(category_sentiments) AS e,
         generate_subscripts(category_sentiments, 1) AS position FROM folded)"""

_TOP = """top AS (
  SELECT response_id, e AS top FROM (
    SELECT response_id, e, row_number() OVER (PARTITION BY response_id
      ORDER BY abs(e.subcategory_sentiment_score) DESC, position DESC) AS r FROM entries) WHERE r = 1)"""

TOP_SENTIMENT_SQL = "WITH " + FO.FOLDED_CTE + ", " + _ENTRIES + ", " + _TOP + """
SELECT response_id, summary_name, summary_score,
  CASE WHEN summary_score IS NULL THEN NULL
       ELSE '(' || CASE WHEN summary_score > 0 THEN '+' WHEN summary_score < 0 THEN '-' ELSE '' END
            || (tenths // 10) || '.' || (tenths % 10) || ')' END AS score_text,
  CASE WHEN summary_score IS NULL THEN NULL WHEN summary_score > 0.5 THEN 'positive'
       WHEN summary_score < -0.5 THEN 'negative' ELSE 'neutral' END AS band,
  CASE WHEN n_entries - 1 > 0 AND summary_name <> 'Irrelevant' THEN '+' || (n_entries - 1) || ' more categories' END AS more_text
FROM (SELECT *, near - CAST((16 * abs(summary_score) - (2 * near - 1)) + 4 * abs(summary_score) < 0 AS INT) AS tenths
FROM (SELECT *, CAST(floor(abs(summary_score) * 10 + 0.5) AS BIGINT) AS near
FROM (
  SELECT f.response_id, f.n_entries,
    CASE WHEN lower(f.response_relevancy) LIKE '%irrelevant%' OR lower(f.response_relevancy) LIKE '%nonsense%'
           THEN 'Irrelevant'
         WHEN f.n_entries = 0 THEN 'No categories'
         ELSE t.top.category || ' → ' || t.top.subcategory END AS summary_name,
    CASE WHEN lower(f.response_relevancy) LIKE '%irrelevant%' OR lower(f.response_relevancy) LIKE '%nonsense%'
           THEN NULL ELSE t.top.subcategory_sentiment_score END AS summary_score
  FROM folded f LEFT JOIN top t USING (response_id))))
"""

REVIEW_STATUS_SQL = _over_folded("""
SELECT response_id, flagged, CASE WHEN flagged THEN 'recommended' ELSE 'random_sample' END AS status
FROM (SELECT response_id, coalesce(len(list_filter(category_sentiments,
        lambda x: abs(x.category_sentiment_score) > 0.5 OR abs(x.subcategory_sentiment_score) > 0.5)) > 0, false)
        AS flagged FROM folded)
""")

STATUS_COUNTS_SQL = "SELECT status, count(*) AS n_reviews FROM (" + REVIEW_STATUS_SQL + ") GROUP BY 1"

RELEVANCY_COUNTS_SQL = _over_folded(
    "SELECT response_relevancy, count(*) AS n_reviews FROM folded GROUP BY 1")

RELEVANCY_FLAGS_SQL = _over_folded("""
SELECT response_id,
  lower(response_relevancy) LIKE '%irrelevant%' OR lower(response_relevancy) LIKE '%nonsense%' AS is_irrelevant,
  response_relevancy IS DISTINCT FROM 'useful' AS is_not_useful
FROM folded
""")

PAIR_LIST_SQL = _over_folded("""
SELECT response_id, array_to_string(list_transform(category_sentiments,
  lambda x: x.category || ':' || x.subcategory), ', ') AS pairs FROM folded
""")

SNIPPETS_SQL = _over_folded("""
SELECT response_id, CASE WHEN length(question_response) > 200
  THEN substring(question_response, 1, 200) || '...' ELSE question_response END AS snippet FROM folded
""")

VISIT_TEXT_SQL = _over_folded("""
SELECT response_id, strftime(timezone('UTC', visit_datetime), '%a, %b %-d, %Y') AS visit_date,
  strftime(timezone('UTC', visit_datetime), '%I:%M %p') AS visit_clock FROM folded
""")

SCORE_BANDS_SQL = "WITH " + FO.FOLDED_CTE + ", " + _ENTRIES + """
SELECT response_id, CAST(position AS INT) AS position,
  CASE WHEN e.category_sentiment_score > 0.5 THEN 'positive' WHEN e.category_sentiment_score < -0.5
       THEN 'negative' ELSE 'neutral' END AS category_band,
  CASE WHEN e.subcategory_sentiment_score > 0.5 THEN 'positive' WHEN e.subcategory_sentiment_score < -0.5
       THEN 'negative' ELSE 'neutral' END AS subcategory_band
FROM entries
"""

CATEGORY_ROLLUP_SQL = "WITH " + FO.FOLDED_CTE + ", " + _ENTRIES + """
SELECT response_id, e.category AS category, CAST(min(position) AS INT) AS first_position,
  arg_min(e.category_sentiment_score, position) AS category_sentiment_score,
  arg_min(e.category_sentiment_label, position) AS category_sentiment_label,
  CAST(count(*) AS INT) AS n_subcategories
FROM entries GROUP BY 1, 2
"""

TAXONOMY_COVERAGE_SQL = "WITH " + FO.FOLDED_CTE + ", " + _ENTRIES + """,
sel AS (SELECT response_id, e.category AS category, count(DISTINCT e.subcategory) AS selected
        FROM entries JOIN taxonomy t ON t.category = e.category AND t.subcategory = e.subcategory
        GROUP BY 1, 2),
av AS (SELECT category, count(*) AS available FROM taxonomy GROUP BY 1)
SELECT response_id, category, CAST(selected AS INT) AS selected, CAST(available AS INT) AS available,
  selected || '/' || available AS coverage_text
FROM sel JOIN av USING (category)
"""


def _queue_sql(with_store_filter: bool) -> str:
    from labelaudit.operators.sampling import RANDOM_SAMPLE_SQL

    body = "WITH " + FO.FOLDED_CTE + ", " + _ENTRIES + ", " + _TOP + """,
tags AS (SELECT response_id, list(category ORDER BY p) AS categories FROM (
  SELECT response_id, e.category AS category, min(position) AS p FROM entries GROUP BY 1, 2) GROUP BY 1),
page AS (SELECT f.*, lower(f.response_relevancy) LIKE '%irrelevant%'
                     OR lower(f.response_relevancy) LIKE '%nonsense%' AS irr
         FROM folded f WHERE f.response_id IN (""" + RANDOM_SAMPLE_SQL + """))
"""
    if with_store_filter:
        return body + "SELECT response_id, store_key FROM page WHERE store_key = 'S0417'"
    return body + """
SELECT p.response_id, p.question_response, p.overall_sentiment_label, p.overall_sentiment_score,
  CASE WHEN irr THEN 'Irrelevant' WHEN n_entries = 0 THEN 'No categories'
       ELSE t.top.category || ' → ' || t.top.subcategory END AS summary_name,
  CASE WHEN irr THEN NULL ELSE t.top.subcategory_sentiment_score END AS summary_score,
  greatest(n_entries - 1, 0) AS more_categories,
  CASE WHEN irr THEN [] ELSE coalesce(g.categories, []) END AS categories
FROM page p LEFT JOIN top t USING (response_id) LEFT JOIN tags g USING (response_id)
"""


DASHBOARD_SAMPLE_SQL = _queue_sql(False)
STORE_FILTER_AFTER_PAGE_SQL = _queue_sql(True)

_STRIP = ("regexp_replace(COL, '^" + TX.WHITESPACE_CLASS + "+|" + TX.WHITESPACE_CLASS + "+$', '', 'g')")

REWRITE_RULE_SQL = _over_folded("""
SELECT response_id,
  CASE WHEN profane AND length(""" + _STRIP.replace("COL", "rewritten_comment") + """) > 0
       THEN """ + _STRIP.replace("COL", "rewritten_comment") + """ END AS rewrite,
  lower(response_relevancy) LIKE '%irrelevant%' OR lower(response_relevancy) LIKE '%nonsense%' AS irrelevant,
  CASE WHEN lower(response_relevancy) LIKE '%irrelevant%' OR lower(response_relevancy) LIKE '%nonsense%'
       THEN 0 ELSE n_entries END AS n_entries
FROM folded
""")

REVIEWS_BY_STATUS_SQL = _over_folded("""
SELECT response_id, 'random_sample' AS status FROM folded
WHERE response_id NOT IN (SELECT survey_response_id FROM evaluations WHERE survey_response_id IS NOT NULL)
""")


def unique_categories(rv: DataFrame) -> DataFrame:
    """Distinct categories of each folded review in first-seen order (the
    tags shown beside a review)."""
    return rv.select("response_id", F.array_distinct(
        F.transform("category_sentiments", lambda e: e["category"])).alias("categories"))


UNIQUE_CATEGORIES_SQL = "WITH " + FO.FOLDED_CTE + ", " + _ENTRIES + """
SELECT f.response_id, coalesce(t.categories, []) AS categories
FROM folded f LEFT JOIN (
  SELECT response_id, list(category ORDER BY p) AS categories FROM (
    SELECT response_id, e.category AS category, min(position) AS p FROM entries GROUP BY 1, 2)
  GROUP BY 1) t USING (response_id)
"""
