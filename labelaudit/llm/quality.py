"""Quality classifier: support vectors over naive Bayes features.

A text is described by which n-grams it has: of its words, and of its words'
forms (letter case, digits, punctuation, and whether a word repeats the one
before), which tell tables, shouting and padding from prose.  Every indicator is
scaled by the logarithm of how much commoner it is in good texts than in bad
ones, and a linear model with hinge loss is fitted on top by dual coordinate
descent.  Margins become probabilities by a logistic curve fitted to texts that
the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.batches import pieces, text_table
from labelaudit.sources.tables import table_path

# The model is fitted to at most so many labelled texts, drawn by a hash of their ids.
TRAIN_TEXTS = 10_000
CELLS_LOG2 = 18  # hashed n-grams
WORD_GRAMS, FORM_GRAMS = 1, 3
COST, PASSES = 0.1, 10
KINDS = bytes(97 if 97 <= c <= 122 or c > 127 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c
              for c in range(256))


def squeezed(form: bytes) -> int:
    """Hash of a word's form with runs of one kind of character cut to one."""
    return crc32(bytes(c for i, c in enumerate(form) if not i or c != form[i - 1]))


class Forms(dict):
    def __missing__(self, form: bytes) -> int:
        value = squeezed(form)
        if len(self) < 100_000:
            self[form] = value
        return value


def grams(text: str | None, forms: Forms) -> np.ndarray:
    """The distinct cells of a text's n-grams; cell 0 is in every text."""
    data = (text or "").encode()
    words = np.fromiter(map(crc32, data.lower().split()), np.uint64)
    shapes = np.fromiter(map(forms.__getitem__, data.translate(KINDS).split()), np.uint64)
    shapes[1:] += np.uint64(1 << 33) * (words[1:] == words[:-1])
    found = [np.zeros(1, np.uint64)]
    for start, longest, tokens in ((1, WORD_GRAMS, words), (5, FORM_GRAMS, shapes)):
        code = np.full(len(tokens), start, np.uint64)
        for n in range(min(longest, len(tokens))):
            code = (code[:len(tokens) - n] + tokens[n:]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(31)
            found.append((code * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - CELLS_LOG2))
    return np.unique(np.concatenate(found)).astype(np.int32)


def hinge_weights(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model, by dual coordinate descent."""
    weights, dual = np.zeros(len(scale)), np.zeros(len(rows))
    squares = np.array([scale[r] @ scale[r] for r in rows])
    rng = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            r = rows[i]
            slope = signs[i] * (weights[r] @ scale[r]) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), COST)
            if new != dual[i]:
                weights[r] += (new - dual[i]) * signs[i] * scale[r]
                dual[i] = new
    return weights * scale


def logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from margins to probabilities (Newton's method)."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    ab = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target))
        ab -= np.clip(step, -1, 1)
    return max(float(ab[0]), 0.0), float(ab[1])


def fitted(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Weight of every cell; a text's probability is the logistic function of their sum."""
    def fit(which: np.ndarray) -> np.ndarray:
        counts = np.ones((2, 1 << CELLS_LOG2))
        for i in which:
            counts[int(good[i]), rows[i]] += 1
        ratio = np.diff(np.log(counts / counts.sum(axis=1, keepdims=True)), axis=0)[0]
        ratio[0] = 1.0
        return hinge_weights([rows[i] for i in which], np.where(good[which], 1, -1), ratio)

    if good.all() or not good.any():
        weights = np.zeros(1 << CELLS_LOG2)
        weights[0] = np.log((good.sum() + 1) / ((~good).sum() + 1))
        return weights
    order = np.arange(len(rows))
    unseen = order % 5 == 4 if len(rows) >= 50 else order >= 0
    trial = fit(order[~unseen] if not unseen.all() else order)
    slope, offset = logistic(np.array([trial[rows[i]].sum() for i in order[unseen]]), good[unseen])
    weights = fit(order) * slope
    weights[0] += offset
    return weights


def learn(texts: DataFrame, labels: DataFrame, most: int = TRAIN_TEXTS) -> np.ndarray:
    """The model from ``labels`` (id, good: 0 or 1) of ``texts`` (id, text).
    Labels that are null or have no text row teach nothing; of more than
    ``most`` labels, a repeatable random sample is used.  Without labels every
    text scores one half."""
    chosen = labels.where("good in (0, 1)").orderBy(F.xxhash64("id"), "id", "good").limit(most)
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "good")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forms = Forms()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "good": batch["good"], "cells": [grams(t, forms) for t in batch["text"]]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [b for b in batches if len(b)]:
            sample = pd.concat(parts).sort_values("id", key=lambda ids: ids * 0x9E3779B97F4A7C1, kind="stable")
            weights = fitted(list(sample["cells"]), sample["good"].to_numpy() == 1)
            cell = np.flatnonzero(weights)
            yield pd.DataFrame({"cell": cell, "weight": weights[cell]})

    model = (rows.mapInPandas(describe, "id long, good int, cells array<int>").repartition(1)
             .mapInPandas(fit, "cell int, weight double").toPandas())
    weights = np.zeros(1 << CELLS_LOG2, np.float32)
    weights[model["cell"]] = model["weight"]
    return weights


def quality(text: Column, weights) -> Column:
    """Probability (double) that a text is good.  ``weights``: the broadcast
    model.  Null and blank texts all have the same score."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forms = Forms()
        for batch in pieces(batches):
            sums = np.array([weights.value[grams(x.as_py(), forms)].sum(dtype=np.float64) for x in batch])
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50))), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document.  A fifth of the documents, by a hash of
    the id, is held out from learning."""
    docs = text_table(spark, tables_dir, "documents")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))

    def held_out(of: DataFrame) -> Column:
        return F.crc32(of["doc_id"].cast("string")) % 5 == 0

    known = labels.where(~held_out(labels)).select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    model = spark.sparkContext.broadcast(learn(docs.select(F.col("doc_id").alias("id"), "text"), known))
    scored = docs.select("doc_id", held_out(docs).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
