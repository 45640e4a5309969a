"""Words that people mask: which they are, and where readers still see them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelaudit.functions.text import is_blank
from labelaudit.operators.evaluation import evaluations_current
from labelaudit.operators.search import words_of


def masked_words(ev: DataFrame) -> DataFrame:
    """(word): the words that more than half of people's rewrites drop, among the
    rewrites of comments that have them.

    A rewrite counts if its review is profane and the new text is not blank."""
    own, new = (F.array_distinct(words_of(F.col(c))) for c in ("question_response", "human_eval_rewritten_comment"))
    rewrites = (evaluations_current(ev, ("question_response", "human_eval_profane", "human_eval_rewritten_comment"))
                .where(F.col("human_eval_profane") & ~is_blank(F.col("human_eval_rewritten_comment"))))
    dropped, kept = F.array_except(own, new), F.array_intersect(own, new)
    each = rewrites.select(F.inline(F.array(F.struct(dropped.alias("words"), F.lit(1).alias("dropped")),
                                            F.struct(kept.alias("words"), F.lit(-1).alias("dropped")))))
    return (each.select(F.explode("words").alias("word"), "dropped").groupBy("word")
            .agg(F.sum("dropped").alias("balance")).where("balance > 0").select("word"))


def profanity_check(reviews: DataFrame, masked: DataFrame) -> DataFrame:
    """The ``reviews`` whose comment has a word of ``masked``, with those words and
    the ones that are left in the text that readers get: the rewrite of a profane
    review unless it is blank, else the comment.

    A review that is not profane but is listed was probably marked wrongly; a
    profane one with visible words needs a better rewrite.  Store ``masked`` first:
    knowing its size, the planner sends it to the comments if it is small."""
    rewritten = F.col("profane") & ~is_blank(F.col("rewritten_comment"))

    def listed(text: Column, shown: Column) -> Column:
        return F.struct(F.array_distinct(words_of(text)).alias("words"), shown.alias("shown"))

    texts = reviews.select("response_id", "validation_status", "profane", rewritten.alias("rewritten"), F.inline(F.array(
        listed(F.col("question_response"), F.lit(False)),
        listed(F.when(rewritten, F.col("rewritten_comment")), F.lit(True)))))
    found = texts.select("response_id", "validation_status", "profane", "rewritten", "shown", F.explode("words").alias("word"))

    def words(shown: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("shown") == shown, F.col("word"))))

    return (found.join(masked, "word").groupBy("response_id", "validation_status", "profane", "rewritten")
            .agg(words(False).alias("masked_words"), words(True).alias("left"))
            .where(F.size("masked_words") > 0)
            .select("response_id", "validation_status", "profane", "masked_words",
                    F.when(F.col("rewritten"), F.col("left")).otherwise(F.col("masked_words")).alias("visible_words")))
