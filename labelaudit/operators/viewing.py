"""What reviewers saw, how they work, and whom to believe where they disagree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelaudit.operators.history import FLAGS, LABELS
from labelaudit.operators.reports import reviewer_of_decisions
from labelaudit.session import written

ROUNDS = 50


def labels_as_shown(views: DataFrame, steps: DataFrame, state: DataFrame) -> DataFrame:
    """For every view, the labels its review had at that moment, how many decisions
    had been applied by then (steps_before), and how many others were applied
    between the view and the decision that ended it (overtaken_by).

    ``steps`` are the reviews' applied decisions in order, with the labels after
    each; ``state`` has the labels before any.  Views and steps of a review are
    put on one time line, so no view is paired with every step.  A decision at the
    very time of a view was not seen yet."""
    seen = views.dropDuplicates(["view_id"])
    own = steps.select("response_id", "decision_id", F.col("step").alias("own_step"))
    seen = seen.join(own, ["response_id", "decision_id"], "left")
    line = (seen.where("response_id is not null")
            .select("response_id", F.col("shown_at").alias("at"), F.lit(None).cast("int").alias("step"), "view_id")
            .union(steps.select("response_id", "decided_at", "step", F.lit(None).cast("string"))))
    # Of one instant, views come first.
    order = Window.partitionBy("response_id").orderBy("at", F.col("view_id").isNull(), "step")
    passed = (line.withColumn("steps_before", F.coalesce(F.last("step", ignorenulls=True).over(order), F.lit(0)))
              .where("view_id is not null").select("view_id", "steps_before"))
    names = [f"shown_{k}" for k in LABELS]
    after = steps.select("response_id", F.col("step").alias("steps_before"),
                         F.struct(*[F.col(f"after_{k}").alias(n) for k, n in zip(LABELS, names)]).alias("changed"))
    start = state.select("response_id", F.struct(*[F.col("category_sentiments" if k == "entries" else k).alias(n)
                                                   for k, n in zip(LABELS, names)]).alias("first"))

    def shown(name: str) -> Column:
        value = F.when(F.col("changed").isNotNull(), F.col("changed")[name]).otherwise(F.col("first")[name])
        known = F.col("first").isNotNull()
        return (F.when(known, F.coalesce(value, F.lit(False))) if name[6:] in FLAGS else value).alias(name)

    rows = (seen.join(passed, "view_id", "left").withColumn("steps_before", F.coalesce("steps_before", F.lit(0)))
            .join(after, ["response_id", "steps_before"], "left").join(start, "response_id", "left"))
    between = F.when(F.col("own_step").isNotNull(), F.greatest(F.col("own_step") - 1 - F.col("steps_before"), F.lit(0)))
    return rows.select("view_id", "response_id", "reviewer_id", "shown_at", F.col("steps_before").cast("int"),
                       *map(shown, names), between.cast("int").alias("overtaken_by"))


def reviewer_sessions(views: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Working sessions: a reviewer's views belong together as long as each is
    shown less than ``gap`` after the one before.  Views without a reviewer do not count."""
    rows = views.where("reviewer_id is not null").dropDuplicates(["view_id"])
    own = Window.partitionBy("reviewer_id").orderBy("shown_at", "view_id")
    begins = F.coalesce(F.col("shown_at") >= F.lag("shown_at").over(own) + F.expr(f"interval {gap}"), F.lit(True))
    rows = rows.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(own))
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 60e6
    return (rows.groupBy("reviewer_id", "session")
            .agg(F.min("shown_at").alias("started_at"), F.max("shown_at").alias("ended_at"), F.count("view_id").alias("views"),
                 F.countDistinct("response_id").alias("reviews"), F.countDistinct("decision_id").alias("decisions"))
            .select("reviewer_id", "started_at", "ended_at", "views", "reviews", "decisions", minutes.alias("minutes")))


def votes_of(applied: DataFrame, valid: DataFrame, views: DataFrame) -> DataFrame:
    """(response_id, reviewer_id, label): the overall label that each person gave
    a review last.  A last decision without a label is no vote."""
    given = (applied.select("decision_id", "response_id", F.col("human_overall_sentiment_label").alias("label"))
             .join(valid.select("decision_id", "decided_at"), "decision_id").join(reviewer_of_decisions(views), "decision_id")
             .withColumn("reviewer_id", F.col("view.reviewer_id")).where("reviewer_id is not null"))
    last = F.max_by(F.struct("label"), F.struct("decided_at", "decision_id")).alias("last")
    return (given.groupBy("response_id", "reviewer_id").agg(last)
            .select("response_id", "reviewer_id", "last.label").where("label is not null"))


def chances(votes: list, labels: dict[str, int], trust: dict[str, float]) -> np.ndarray:
    """Probability of every label (columns) for reviews (rows), by how reliable their voters are."""
    sizes = [len(v) for v in votes]
    row = np.repeat(np.arange(len(votes)), sizes)
    flat = [x for v in votes for x in v]
    r = np.array([trust[x["reviewer_id"]] for x in flat])
    other = np.log((1 - r) / max(1, len(labels) - 1))
    score = np.repeat(np.bincount(row, other, len(votes))[:, None], len(labels), axis=1)
    np.add.at(score, (row, [labels[x["label"]] for x in flat]), np.log(r) - other)
    p = np.exp(score - score.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def settled_labels(votes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """For reviews with two or more ``votes``, the label most likely to be right,
    its probability, and the voters with how reliable each is.

    Expectation maximisation: labels follow from how reliable the voters are, and
    that from how probable the labels are that they voted for.  Reviews stay
    distributed; only a number for each person, and the labels in use, pass through
    Spark's driver."""
    voters = F.array_sort(F.collect_list(F.struct("reviewer_id", "label")))
    reviews = written(votes.groupBy("response_id").agg(voters.alias("votes")).where(F.size("votes") > 1), "votes")
    each = reviews.select(F.inline("votes"), F.col("votes.label").alias("all"))
    labels = {r[0]: i for i, r in enumerate(sorted(each.select("label").distinct().collect(), key=lambda r: r[0]))}
    share = F.size(F.filter("all", lambda x: x == F.col("label"))) / F.size("all")

    def trusted(sums: DataFrame) -> dict[str, float]:
        return {r["reviewer_id"]: (1 + r["right"]) / (2 + r["n"]) for r in sums.collect()}

    def summed(trust: dict[str, float]):
        def right(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                p = chances(batch["votes"].tolist(), labels, trust)
                rows = [(v["reviewer_id"], p[i, labels[v["label"]]]) for i, own in enumerate(batch["votes"]) for v in own]
                found = pd.DataFrame(rows, columns=["reviewer_id", "right"]).groupby("reviewer_id")["right"]
                yield found.agg(right="sum", n="count").reset_index()
        return right

    trust = trusted(each.groupBy("reviewer_id").agg(F.sum(share).alias("right"), F.count(F.lit(1)).alias("n")))
    for _ in range(rounds - 1):
        sums = reviews.select("votes").mapInPandas(summed(trust), "reviewer_id string, right double, n long")
        trust = trusted(sums.groupBy("reviewer_id").agg(F.sum("right").alias("right"), F.sum("n").alias("n")))
    names = list(labels)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = chances(batch["votes"].tolist(), labels, trust)
            best = p.round(6).argmax(axis=1)  # ties: the first label in code point order
            yield pd.DataFrame({
                "response_id": batch["response_id"], "label": [names[b] for b in best], "probability": p[np.arange(len(p)), best],
                "votes": [len(v) for v in batch["votes"]],
                "agreeing": [sum(x["label"] == names[b] for x in v) for v, b in zip(batch["votes"], best)],
                "voters": [[{**x, "reliability": trust[x["reviewer_id"]]} for x in v] for v in batch["votes"]]})

    return reviews.mapInPandas(settle, "response_id string, label string, probability double, votes int, agreeing int, "
                                       "voters array<struct<reviewer_id: string, label: string, reliability: double>>")
