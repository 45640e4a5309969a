"""Chat formatting: conversations in reply order, without quotations.

Messages may quote earlier ones in lines that start with ``>``, deeper where a
quotation has quotations itself.  Neighbouring lines of one level are a passage.
Passages are normalised, hashed and joined to the messages that said them in the
same conversation, as a whole and by their sentences and lines, so a quotation may
be wrapped anew or leave parts out.  Messages are then put in reply order (each
answer, with what follows from it, after the message it answers), and quotations
are left out.  DataFrame functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.functions.once import with_columns_once
from labelaudit.llm.threads import placed
from labelaudit.session import written
from labelaudit.sources.tables import table_path

MARKS = r"^\s*>[\s>]*"
INTRODUCTION = r"(?:^|\s)wrote:\s*$"
SENTENCE_END = r"(?<=[.!?…]) |(?<=[。！？])"


def lines_of(text: Column) -> Column:
    """The lines of a text: level of quotation, and content."""

    def parsed(line: Column) -> Column:
        return F.struct(F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", "")).alias("level"),
                        F.regexp_replace(line, MARKS, "").alias("said"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parsed)


def without_quotations(lines: Column) -> Column:
    """The text a message adds itself, without lines that introduce a quotation."""

    def own(line: Column, i: Column) -> Column:
        introduces = line["said"].rlike(INTRODUCTION) & (F.get(lines, i + 1)["level"] > 0)
        return (line["level"] == 0) & ~F.coalesce(introduces, F.lit(False))

    return F.regexp_replace(F.array_join(F.transform(F.filter(lines, own), lambda x: x["said"]), "\n"), r"^\s+|\s+$", "")


def passages_of(lines: Column) -> Column:
    """The passages of a message: ``level``, and ``said`` in lower case with single
    spaces, its lines apart.  Control characters count as white space, which leaves
    two of them free to mark where a passage begins and where its level ends."""

    def marked(line: Column, i: Column) -> Column:
        begins = ~F.get(lines, i - 1)["level"].eqNullSafe(line["level"])
        said = F.trim(F.regexp_replace(F.lower(line["said"]), r"[\s\p{Cntrl}]+", " "))
        return F.concat(F.when(begins, F.concat(F.lit("\x01"), line["level"].cast("string"), F.lit("\x02"))).otherwise("\n"), said)

    passages = F.split(F.substring(F.array_join(F.transform(lines, marked), ""), 2, 2**31 - 1), "\x01")
    return F.transform(passages, lambda p: F.struct(F.substring_index(p, "\x02", 1).cast("int").alias("level"),
                                                    F.substring_index(p, "\x02", -1).alias("said")))


def pieces_of(said: Column) -> Column:
    """Length and hash of a passage as a whole, of its sentences and of its lines."""
    whole = F.trim(F.regexp_replace(said, r"\n+", " "))
    pieces = F.array_distinct(F.concat(F.array(whole), F.split(whole, SENTENCE_END), F.split(said, "\n")))
    return F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.struct(F.length(p).alias("length"), F.xxhash64(p).alias("hash")))


def answered(messages: DataFrame) -> DataFrame:
    """(conv, turn, answers): the turn that each quoting message answers, from
    ``messages`` (conv, turn, passages).

    The longest piece of a passage that earlier messages have said decides whom it
    quotes.  If several have said it, such as "Yes.", that stays open.  Of the
    messages quoted at the lowest level, the latest is the one answered."""
    passages = messages.where("conv is not null and turn is not null").select("conv", "turn", F.inline("passages"))
    pieces = passages.select("conv", "turn", F.xxhash64("said").alias("passage"), "level", F.inline(pieces_of(F.col("said"))))
    # Two turns tell whether a piece was said once: a phrase that all use stays small.
    by_turn = Window.partitionBy("conv", "hash").orderBy("turn")
    said = (pieces.where("level = 0").select("conv", "hash", "turn").withColumn("r", F.dense_rank().over(by_turn)).where("r <= 2")
            .groupBy("conv", "hash").agg(F.min("turn").alias("first"), F.max("turn").alias("second")))
    once = (F.col("second") == F.col("first")) | (F.col("second") >= F.col("turn"))
    found = pieces.where("level > 0").join(said, ["conv", "hash"]).where("first < turn").withColumn("answers", F.when(once, F.col("first")))
    return (found.groupBy("conv", "turn", "passage", "level").agg(F.max_by("answers", F.struct("length", "answers")).alias("answers"))
            .where("answers is not null").groupBy("conv", "turn")
            .agg(F.max_by("answers", F.struct(-F.col("level"), "answers")).alias("answers")))


def chats(messages: DataFrame) -> DataFrame:
    """(conv, place, turn, role, answers, chat) from ``messages`` (conv_id, turn,
    role, text): every message with its place in reply order, from 0.

    ``answers`` is the turn that a quoting message answers; others answer the one
    before.  ``chat`` is the marked text, empty if a message adds nothing of its own;
    joined by place, it is the formatted conversation, which may have any length.
    Repeated rows count once; messages of one turn are ordered by role and text; a
    missing turn comes first, a missing role is ``user``.  Messages without a
    conversation are conversations of their own.
    """
    rows = messages.select(F.col("conv_id").alias("conv"), F.col("turn").cast("bigint").alias("turn"),
                           F.coalesce("role", F.lit("user")).alias("role"), "text").distinct()
    parsed = with_columns_once(rows, {"lines": lines_of(F.col("text"))})
    stored = written(parsed.select("conv", "turn", "role", without_quotations(F.col("lines")).alias("text"),
                                   passages_of(F.col("lines")).alias("passages")), "messages")
    own = stored.select("conv", "turn", "role", "text")
    alone = own.where("conv is null").selectExpr("*", "cast(null as bigint) as answers", "0L as place")
    marked = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n")))
    return (placed(own.where("conv is not null"), answered(stored)).unionByName(alone)
            .select("conv", "place", "turn", "role", "answers", marked.alias("chat")))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every conversation, marked and in reply order, without quotations."""
    return chats(spark.read.parquet(table_path(tables_dir, "conversations"))).withColumnRenamed("conv", "conv_id")
