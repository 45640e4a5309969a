"""From raw documents to token ids, in five stages.

Documents in no known language are dropped, one document of each group of near
copies is kept, personal data is masked, sources are mixed to their weights, and
what the mix holds is encoded.  Every stage takes (spark, docs, tables_dir),
works on all that the stage before kept, and is written before the next begins,
so a lost executor never costs more than the stage at hand.

A document has the columns doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm import bpe, language, mixing, private, simhash
from labelaudit.llm.batches import small_batches, text_table
from labelaudit.session import checkpointed, new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(docs: DataFrame) -> DataFrame:
    """The columns of documents; texts go to Python in small batches."""
    small_batches(docs.sparkSession)
    return docs.select(*COLUMNS)


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in.
    Null texts and texts without a letter go.  Where no document has a ``lang``
    to learn from, all texts with a letter stay."""
    docs = documents(docs)
    prototypes = language.learn(docs.select("text", "lang"))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(*COLUMNS, language.language(F.col("text"), prototypes).alias("found"))
    return (found.where(F.col("found.lang") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "found.lang")).select(*COLUMNS))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, once: that with the smallest
    id, or one without an id where none has any.  Different texts are different
    documents, even if they share an id."""
    docs = documents(docs)
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))
    key = F.unhex(F.md5(named)).alias("key")
    rows = checkpointed(docs.select("doc_id", key, simhash.fingerprint(F.col("text"), 3).alias("print")))
    first = rows.groupBy("print").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    groups = checkpointed(first.join(simhash.print_groups(rows), "print"))
    kept = groups.groupBy("component").agg(F.min("first").alias("kept"))
    kept = groups.join(kept, "component").select("print", F.col("kept.key").alias("kept"))
    copies = rows.join(kept, "print").where("key != kept").select("key").distinct()
    return docs.select(*COLUMNS, key).join(copies, "key", "left_anti").dropDuplicates(["key"]).select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return documents(docs).withColumn("text", private.masked(F.col("text"))).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of all sources: a row for each part of a document that it takes,
    as often as it takes it.  Blank texts have nothing to give."""
    parts = mixing.mixed_documents(documents(docs))
    return parts.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids) for every part of a document."""
    return bpe.encode(documents(docs)).select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", without_near_copies),
    ("personal data masking", without_personal_data),
    ("source mixing", mixed),
    ("token encoding", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's table stays in
    a new folder below the shared one."""
    docs, folder = text_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
