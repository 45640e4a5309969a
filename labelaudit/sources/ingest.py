"""Validated load of the flattened sentiment rows.

Every row is checked once; valid rows are written, each once, as the clean
source table and failing rows go to a quarantine table with the first rule
they break.  Rules (exact comparisons, case and spaces matter):

1. ``missing_id``        id null or blank
2. ``blank_text``        comment null or only white space
3. ``bad_relevancy``     not one of the three relevancy values
4. ``bad_overall_score`` null or outside 1..5
5. for rows naming a category or subcategory:
   ``bad_pair`` (not a taxonomy pair), ``bad_label`` (a label null or not
   Positive/Negative/Neutral), ``bad_score`` (category score null or outside
   [-3, 3], subcategory score null or outside [-1, 1]).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labelaudit import schemas
from labelaudit.functions import labels as LB
from labelaudit.functions import text as TX

HASH = "guest_sentiment_score_hash_key"


def with_reject_reason(src: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Source rows with a ``_reason`` column (null for valid rows)."""
    tax = taxonomy.select(F.col("category").alias("_tc"), F.col("subcategory").alias("_ts"), F.lit(True).alias("_in_tax"))
    cat, sub = F.col("comment_category"), F.col("comment_subcategory")
    j = src.join(tax, (cat == F.col("_tc")) & (sub == F.col("_ts")), "left")
    names_pair = TX.non_empty(cat) | TX.non_empty(sub)
    cs, ss = F.col("category_sentiment_score"), F.col("subcategory_sentiment_score")
    reason = (
        F.when(TX.is_blank(F.col("survey_response_id")), F.lit("missing_id"))
        .when(TX.is_blank(F.col("question_response")), F.lit("blank_text"))
        .when(~LB.is_relevancy_label(F.col("response_relevancy")), F.lit("bad_relevancy"))
        .when(~F.coalesce(F.col("overall_sentiment_score").between(1, 5), F.lit(False)),
              F.lit("bad_overall_score"))
        .when(names_pair & F.col("_in_tax").isNull(), F.lit("bad_pair"))
        .when(names_pair & ~(LB.is_sentiment_label(F.col("category_sentiment_label"))
                             & LB.is_sentiment_label(F.col("subcategory_sentiment_label"))),
              F.lit("bad_label"))
        .when(names_pair & ~F.coalesce(cs.between(-3.0, 3.0) & ss.between(-1.0, 1.0), F.lit(False)),
              F.lit("bad_score")))
    return j.withColumn("_reason", reason).drop("_tc", "_ts", "_in_tax")


def valid_rows(src: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Valid source rows, exact copies once, all columns unchanged."""
    return (with_reject_reason(src, taxonomy).where(F.col("_reason").isNull())
            .drop("_reason").dropDuplicates([HASH]))


def ingest_sentiment_rows(spark: SparkSession, source_path: str, taxonomy_path: str,
                          out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read raw rows with the fixed schema, check each distinct row once and
    write it under ``out_dir/checked`` split by outcome: ``status=valid``
    is the clean table (the 32 source columns), ``status=rejected`` the
    rejected rows; ``out_dir/quarantine`` gets the rejected rows' key, id
    and reason.  One scan and one shuffle of the source.  Returns the clean
    and quarantine tables as read back from storage."""
    src = spark.read.schema(schemas.SENTIMENT_ROWS).parquet(source_path)
    taxonomy = spark.read.schema(schemas.TAXONOMY).parquet(taxonomy_path)
    checked = (with_reject_reason(src, taxonomy).dropDuplicates([HASH])
               .withColumn("status", F.when(F.col("_reason").isNull(), F.lit("valid"))
                           .otherwise(F.lit("rejected"))))
    checked.write.partitionBy("status").mode("errorifexists").parquet(f"{out_dir}/checked")
    # Read with a fixed schema, as a load without valid or without failing rows writes no such folder.
    stored = (spark.read.schema(StructType([*schemas.SENTIMENT_ROWS, StructField("_reason", StringType()),
                                            StructField("status", StringType())]))
              .parquet(f"{out_dir}/checked"))
    quarantine_path = f"{out_dir}/quarantine"
    (stored.where("status = 'rejected'").select(HASH, "survey_response_id", F.col("_reason").alias("reason"))
     .write.mode("errorifexists").parquet(quarantine_path))
    quarantine = spark.read.schema(f"{HASH} string, survey_response_id string, reason string").parquet(quarantine_path)
    return stored.where("status = 'valid'").drop("_reason", "status"), quarantine


# Reference SQL (DuckDB) of the validated load: every row with its first
# broken rule (null when valid).
def _blank(c: str) -> str:
    return (f"({c} IS NULL OR length(regexp_replace({c}, '^{TX.WHITESPACE_CLASS}+|"
            f"{TX.WHITESPACE_CLASS}+$', '', 'g')) = 0)")


CHECKED_ROWS_CTE = """
checked AS (
  SELECT s.*, CASE
    WHEN """ + _blank("survey_response_id") + """ THEN 'missing_id'
    WHEN """ + _blank("question_response") + """ THEN 'blank_text'
    WHEN response_relevancy IS NULL
      OR response_relevancy NOT IN ('useful', 'profane but useful', 'nonsense or irrelevant') THEN 'bad_relevancy'
    WHEN overall_sentiment_score IS NULL OR overall_sentiment_score NOT BETWEEN 1 AND 5 THEN 'bad_overall_score'
    WHEN coalesce(comment_category, '') = '' AND coalesce(comment_subcategory, '') = '' THEN NULL
    WHEN NOT EXISTS (SELECT 1 FROM taxonomy t WHERE t.category = s.comment_category
                     AND t.subcategory = s.comment_subcategory) THEN 'bad_pair'
    WHEN category_sentiment_label IS NULL OR subcategory_sentiment_label IS NULL
      OR category_sentiment_label NOT IN ('Positive', 'Negative', 'Neutral')
      OR subcategory_sentiment_label NOT IN ('Positive', 'Negative', 'Neutral') THEN 'bad_label'
    WHEN category_sentiment_score IS NULL OR subcategory_sentiment_score IS NULL
      OR category_sentiment_score NOT BETWEEN -3 AND 3
      OR subcategory_sentiment_score NOT BETWEEN -1 AND 1 THEN 'bad_score' END AS reason
  FROM (SELECT DISTINCT ON (guest_sentiment_score_hash_key) * FROM sentiment_rows) s)"""

INGEST_SENTIMENT_ROWS_SQL = "WITH " + CHECKED_ROWS_CTE + "\nSELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL"

SOURCE_QUARANTINE_SQL = ("WITH " + CHECKED_ROWS_CTE + "\nSELECT guest_sentiment_score_hash_key, "
                         "survey_response_id, reason FROM checked WHERE reason IS NOT NULL")
