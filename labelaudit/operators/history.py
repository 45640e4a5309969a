"""The history behind every evaluation: each applied decision with the labels
before and after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelaudit.operators.decisions import label_patch

FLAGS = ("profane", "irrelevant")
TEXTS = ("rewritten_comment", "overall_sentiment_label", "overall_sentiment_score")
LABELS = (*FLAGS, *TEXTS, "entries")


def decision_audit_log(valid: DataFrame, state: DataFrame) -> DataFrame:
    """One row per accept or override decision, in the order in which they apply
    to their review.

    ``valid``: valid decisions; ``state``: the reviews' labels before them.  A
    label has the value of the last override that names it, else that of the
    state, so running windows give every step without replaying the log."""
    patched = label_patch(valid).where("_kind != 'skip'")
    over = F.col("_kind") == "override"
    given = {k: F.when(over, F.col(f"p_{k}")) for k in TEXTS + ("profane",)}
    given["irrelevant"] = F.when(over, F.struct(F.col("p_irrelevant").alias("v")))
    given["entries"] = F.when(over, F.col("p_category_sentiments"))
    start = state.select("response_id", *[F.struct(F.col("category_sentiments" if k == "entries" else k).alias("v")).alias(f"o_{k}")
                                          for k in LABELS])
    steps = patched.select("response_id", "decision_id", "decision", "decided_at",
                           *[c.alias(f"g_{k}") for k, c in given.items()]).join(start, "response_id")
    order = Window.partitionBy("response_id").orderBy("decided_at", "decision_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)

    def before(k):
        value = F.coalesce(F.last(f"g_{k}", ignorenulls=True).over(earlier), F.col(f"o_{k}"))["v"]
        return F.coalesce(value, F.lit(False)) if k in FLAGS else value

    rows = steps.select("*", F.row_number().over(order).alias("step"), *[before(k).alias(f"before_{k}") for k in LABELS])
    after = [F.when(F.col(f"g_{k}").isNotNull(), F.col(f"g_{k}")["v"]).otherwise(F.col(f"before_{k}")).alias(f"after_{k}")
             for k in LABELS]
    return rows.select("response_id", "step", "decision_id", "decision", "decided_at", *[f"before_{k}" for k in LABELS], *after)
