"""Fixed-schema readers for the label-audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        table_path(tables_dir, name))


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream, whether it is one parquet file or a folder of them.
    A table that does not exist is an error."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
    if not status:
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(status) == 1 and status[0].isFile():  # Spark streams folders only: take this file of its folder
        reader, path = reader.option("pathGlobFilter", hadoop.getName()), hadoop.getParent().toString()
    return reader.parquet(path)


def related_table_names(base: str) -> dict[str, str]:
    """Names of the tables kept beside a source table: its evaluations and
    its recommendations."""
    return {"source": base, "evaluations": f"{base}_evaluation",
            "recommendations": f"{base}_recommendations"}


def require_columns(df: DataFrame, columns) -> None:
    """Fail early when a table lacks the columns a job needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


# The sixteen source columns the review screens use, renamed to review
# field names (source name, review name).
REVIEW_ROW_COLUMNS = (
    ("survey_response_id", "response_id"),
    ("question_label", "question_label"),
    ("question_response", "question_response"),
    ("response_relevancy", "response_relevancy"),
    ("is_profanity_rewritten_flag", "profane"),
    ("rewritten_question_response", "rewritten_comment"),
    ("overall_sentiment_label", "overall_sentiment_label"),
    ("overall_sentiment_score", "overall_sentiment_score"),
    ("comment_category", "comment_category"),
    ("category_sentiment_label", "category_sentiment_label"),
    ("category_sentiment_score", "category_sentiment_score"),
    ("comment_subcategory", "comment_subcategory"),
    ("subcategory_sentiment_label", "subcategory_sentiment_label"),
    ("subcategory_sentiment_score", "subcategory_sentiment_score"),
    ("store_key", "store_key"),
    ("visit_datetime", "visit_datetime"),
)


def review_rows(src: DataFrame) -> DataFrame:
    """Project flattened source rows to the sixteen review columns."""
    return src.select(*[F.col(a).alias(b) for a, b in REVIEW_ROW_COLUMNS])


# Evaluation columns as the completed list shows them (source, review name).
COMPLETED_COLUMNS = (
    ("survey_response_id", "response_id"),
    ("human_eval_profane", "profane"),
    ("human_eval_rewritten_comment", "rewritten_comment"),
    ("human_eval_irrelevant", "irrelevant"),
    ("human_eval_overall_sentiment_label", "overall_sentiment_label"),
    ("human_eval_overall_sentiment_score", "overall_sentiment_score"),
    ("human_eval_category_sentiments", "category_sentiments_json"),
    ("created_at", "created_at"),
    ("updated_at", "updated_at"),
)


def completed_rows(ev: DataFrame) -> DataFrame:
    """Evaluation rows renamed to review fields."""
    return ev.select(*[F.col(a).alias(b) for a, b in COMPLETED_COLUMNS])


# Reference SQL (DuckDB) of the renamed source scan.
SCAN_SOURCE_SQL = "SELECT " + ", ".join(
    f"{a} AS {b}" if a != b else a for a, b in REVIEW_ROW_COLUMNS) + " FROM sentiment_rows"
