"""Reply order of conversations of any length.

A message that quotes another begins a run, which lasts until the next such
message.  Runs stay whole in reply order, so only their order has to be found:
that of a walk through the tree in which every run hangs on the message that it
answers.  Steps of the walk are linked to the next one, and the links doubled
until they reach its end, so no conversation is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions.once import rank_within
from labelaudit.session import checkpointed

# Messages that look up their run together.
BLOCK = 256


def within(numbers: DataFrame, runs: DataFrame) -> DataFrame:
    """``numbers`` (conv, i) with the columns of the run (conv, start, end) that holds them."""

    spread = runs.withColumn("block", F.expr(f"explode(sequence(start div {BLOCK}, (end - 1) div {BLOCK}))"))
    found = numbers.withColumn("block", F.expr(f"i div {BLOCK}")).join(spread, ["conv", "block"])
    return found.where("i >= start and i < end").drop("block")


def left_to_walk(runs: DataFrame, hung: DataFrame) -> DataFrame:
    """(conv, start, left): how many messages the walk has still to pass when it
    enters each run.  ``hung`` (conv, start, parent, to) names the run and the
    message that a run hangs on; what hangs on later messages comes first.

    The walk enters a run at step ``start`` and leaves it at step ``-start``.
    """
    hung = checkpointed(rank_within(hung, "conv", ["parent", F.col("to").desc(), "start"], name="r", wide=True))
    first = hung.groupBy("conv", F.col("parent").alias("start")).agg(F.min_by("start", "r").alias("child"))
    after = hung.select("conv", (F.col("r") - 1).alias("r"), F.col("start").alias("sibling"), F.col("parent").alias("of"))
    enter = runs.join(first, ["conv", "start"], "left").select(
        "conv", F.col("start").alias("step"), F.coalesce("child", -F.col("start")).alias("next"),
        (F.col("end") - F.col("start")).alias("left"))
    leave = hung.join(after, ["conv", "r"], "left").select(
        "conv", (-F.col("start")).alias("step"),
        F.when(F.col("of") == F.col("parent"), F.col("sibling")).otherwise(-F.col("parent")).alias("next"),
        F.lit(0).cast("bigint").alias("left"))
    end = runs.where("start = 1").selectExpr("conv", "-start as step", "cast(null as bigint) as next", "0L as left")
    walk = checkpointed(enter.union(leave).union(end))
    while not walk.where("next is not null").isEmpty():
        ahead = walk.select("conv", F.col("step").alias("at"), F.col("next").alias("then"), F.col("left").alias("more"))
        # Steps that have reached the end meet themselves, which keeps every key small.
        met = walk.withColumn("at", F.coalesce("next", "step")).join(ahead, ["conv", "at"])
        goes_on = F.col("next").isNotNull()
        walk = checkpointed(met.select("conv", "step", F.when(goes_on, F.col("then")).alias("next"),
                                       (F.col("left") + F.when(goes_on, F.col("more")).otherwise(0)).alias("left")))
    return walk.where("step > 0").select("conv", F.col("step").alias("start"), "left")


def placed(messages: DataFrame, links: DataFrame) -> DataFrame:
    """The ``messages`` (conv, turn, role, text) with the turn that each
    ``answers`` by ``links`` (conv, turn, answers) and its ``place`` in reply
    order, from 0.  Without a link, a message answers the one before."""
    rows = rank_within(messages, "conv", ["turn", "role", "text"], name="i", wide=True)
    numbers = checkpointed(rows.select("conv", "i", "turn").join(links, ["conv", "turn"], "left"))
    sizes = numbers.groupBy("conv").agg(F.max("i").alias("size"))
    starts = numbers.where("i = 1 or answers is not null").select("conv", F.col("i").alias("start"))
    starts = checkpointed(rank_within(starts, "conv", ["start"], name="r", wide=True))
    after = starts.select("conv", (F.col("r") - 1).alias("r"), F.col("start").alias("end"))
    runs = checkpointed(starts.join(after, ["conv", "r"], "left").join(sizes, "conv")
                        .select("conv", "start", F.coalesce("end", F.col("size") + 1).alias("end"), "size"))
    said = (within(numbers, runs).where("turn is not null").groupBy("conv", F.col("turn").alias("answers"))
            .agg(F.min("i").alias("to"), F.min_by("start", "i").alias("parent")))
    hung = (numbers.where("answers is not null").join(said, ["conv", "answers"])
            .select("conv", F.col("i").alias("start"), "parent", "to"))
    runs = runs.join(left_to_walk(runs, hung), ["conv", "start"])
    places = within(numbers.select("conv", "i", "answers"), runs)
    return (rows.join(places.selectExpr("conv", "i", "answers", "size - left + i - start as place"), ["conv", "i"])
            .select("conv", "turn", "role", "text", "answers", "place"))
