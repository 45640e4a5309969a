"""People's labels carried over to pending reviews with the same comment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import entries as E
from labelaudit.functions.text import squeezed
from labelaudit.operators import fold as FO
from labelaudit.operators.evaluation import evaluations_current

CARRIED = ("profane", "irrelevant", "rewritten_comment", "overall_sentiment_label", "overall_sentiment_score", "category_sentiments")


def labels_for_copies(src: DataFrame, ev: DataFrame) -> DataFrame:
    """Pending reviews whose comment people have judged elsewhere (letter case and
    white space aside), with the labels of the judgement changed last, how many
    there are, and how far their overall scores range.

    Judgements are reduced to one row for each comment before they meet the pending
    reviews, so a comment that very many reviews share costs no more than others."""
    columns = [f"human_eval_{c}" for c in CARRIED]
    judged = E.with_parsed_entries(evaluations_current(ev, ("question_response", "updated_at", *columns)),
                                   "human_eval_category_sentiments", "parsed")

    def value(name: str):
        if name == "category_sentiments":
            return F.col("parsed.entries")
        own = F.col(f"human_eval_{name}")
        return F.coalesce(own, F.lit(False)) if name in ("profane", "irrelevant") else own

    score = F.col("human_eval_overall_sentiment_score")
    given = F.struct(F.col("survey_response_id").alias("source_id"), *[value(c).alias(c) for c in CARRIED])
    by_comment = (judged.withColumn("comment", squeezed(F.col("question_response"))).where("comment != ''")
                  .groupBy(F.sha2("comment", 256).alias("digest"))
                  .agg(F.max_by(given, F.struct("updated_at", "survey_response_id")).alias("last"), F.count(F.lit(1)).alias("judged_copies"),
                       F.min(score).alias("lowest_score"), F.max(score).alias("highest_score")))
    done = ev.select(F.col("survey_response_id").alias("response_id")).where("response_id is not null")
    pending = FO.review_headers(src).select("response_id", F.sha2(squeezed(F.col("question_response")), 256).alias("digest"))
    return (pending.join(done, "response_id", "left_anti").join(by_comment, "digest")
            .select("response_id", "last.*", "judged_copies", "lowest_score", "highest_score"))
