"""Which reviews to label next: those least like anything labelled so far."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelaudit.functions import labels as LB
from labelaudit.operators import blocks
from labelaudit.operators import fold as FO
from labelaudit.session import written

BLOCK, LABELLED_BLOCK = 8_192, 32_768


def distances(x: pd.DataFrame, y: pd.DataFrame) -> np.ndarray:
    """1 minus the cosine of every row of ``x`` and ``y``, to six decimals."""
    a, b = (np.stack(d["embedding"].to_numpy()).astype(float) / d["norm"].to_numpy()[:, None] for d in (x, y))
    return (1 - a @ b.T).round(6)


def nearest(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
    """For every row of ``x`` the nearest of ``y``, ties to the smaller id."""
    if not len(x) or not len(y):
        return pd.DataFrame({"id": [], "distance": [], "nearest": []})
    y = y.sort_values("id", ignore_index=True)
    found = [distances(x[lo:lo + 1_024], y) for lo in range(0, len(x), 1_024)]
    best = np.concatenate([d.argmin(axis=1) for d in found])
    return pd.DataFrame({"id": x["id"], "distance": np.concatenate([d.min(axis=1) for d in found]), "nearest": y["id"].to_numpy()[best]})


def to_labelled(pending: DataFrame, labelled: DataFrame) -> DataFrame:
    """(id, distance, nearest) of every pending review with any labelled one,
    block by block."""
    rows = labelled.select(F.col("id").alias("response_id"), "embedding", "norm")
    queries = pending.select(F.col("id").alias("response_id"), "embedding", "norm", F.col("id").alias("leave_out"))
    found = blocks.nearest(blocks.packed(queries, BLOCK, "packed_pending"), blocks.packed(rows, LABELLED_BLOCK, "packed_labelled"), 1, digits=6)
    first = F.min(F.struct(F.round(1 - F.col("similarity"), 6).alias("distance"), F.col("neighbour_id").alias("nearest"))).alias("first")
    return found.groupBy(F.col("query_id").alias("id")).agg(first).select("id", "first.*")


def next_to_label(index: DataFrame, src: DataFrame, ev: DataFrame, n: int = 20) -> DataFrame:
    """``n`` pending reviews of the similarity index, picked one after another:
    always the one whose distance to the nearest labelled or picked review is
    greatest, ties to the smaller id.

    Distances to labelled reviews are worked out once.  Each pick then takes one
    pass over the pending reviews; only the best of every partition is compared."""
    rows = index.select(F.col("response_id").cast("bigint").alias("id"), "response_id", "embedding", "norm", "question_response")
    done = ev.select(F.col("survey_response_id").alias("response_id")).where("response_id is not null").distinct()
    useful = FO.review_headers(src).where(~F.coalesce(LB.is_irrelevant(F.col("response_relevancy")), F.lit(False))).select("response_id")
    # Each review is dealt out once, with what is known of it, and not once for each question.
    known = (rows.join(done.withColumn("done", F.lit(True)), "response_id", "left")
             .join(useful.distinct().withColumn("useful", F.lit(True)), "response_id", "left").where("done or useful"))
    reviews = written(known.select("id", "embedding", "norm", F.coalesce("done", F.lit(False)).alias("done"), "question_response"), "compared_reviews")
    labelled, pending = reviews.where("done").select("id", "embedding", "norm"), reviews.where("not done").drop("done")
    pending = written(pending.join(to_labelled(pending.select("id", "embedding", "norm"), labelled), "id", "left"), "pending_distances")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy of the package
    picks: list[dict] = []
    for _ in range(n):
        chosen = pd.DataFrame([{k: p[k] for k in ("id", "embedding", "norm")} for p in picks])

        def farthest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                rows = rows[~rows["id"].isin(chosen["id"])] if len(chosen) else rows
                if not len(rows):
                    continue
                rows = rows.reset_index(drop=True)
                if len(chosen):
                    new = nearest(rows, chosen)
                    old = rows["distance"].fillna(np.inf)
                    closer = (new["distance"] < old) | ((new["distance"] == old) & (new["nearest"] < rows["nearest"]))
                    rows["distance"] = rows["distance"].where(~closer, new["distance"])
                    rows["nearest"] = rows["nearest"].where(~closer, new["nearest"])
                order = pd.DataFrame({"far": -rows["distance"].fillna(np.inf), "id": rows["id"]}).sort_values(["far", "id"])
                best = rows.loc[order.index[:1]]
                yield best.astype({"nearest": "Int64"})

        best = pending.mapInPandas(farthest, pending.schema).orderBy(F.desc("distance"), "id").limit(1).collect()
        if not best:
            break
        picks.append(best[0].asDict())
    found = [(i, str(p["id"]), p["distance"], None if p["nearest"] is None else str(p["nearest"]), p["question_response"])
             for i, p in enumerate(picks, 1)]
    return index.sparkSession.createDataFrame(
        found, "rank int, response_id string, distance double, nearest_id string, question_response string")
