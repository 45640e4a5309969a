"""Search by meaning: vectors for any text, in the space of the stored embeddings.

Words are hashed to a fixed number of features and weighted by how rare they are.
A ridge regression learns, from comments that have an embedding, which direction
each feature points to; the vector of a text is the sum of its words' directions.
Texts kept out of the learning tell how near such vectors come to stored ones.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelaudit.functions.text import enough_text, non_empty, squeezed
from labelaudit.operators import similarity as SI
from labelaudit.operators.search import WORDS
from labelaudit.session import written

FEATURES, RIDGE = 2_048, 3.0
# Comments learned from, at most about: a random sample of this size fits one task.
LEARNED_FROM = 20_000
KEPT_OUT = 5  # one text in so many tests what was learned
WORD = regex.compile(WORDS)


@lru_cache(1 << 16)
def feature(word: str) -> int:
    return zlib.crc32(word.encode()) % FEATURES


def counts(texts: list[str]) -> np.ndarray:
    """How often each feature occurs in each text."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        for word, n in Counter(WORD.findall(text.lower())).items():
            row[feature(word)] += n
    return out


def weighed(texts: list[str], rarity: np.ndarray) -> np.ndarray:
    x = counts(texts) * rarity
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, length, out=x, where=length > 0)


def fit(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """What a feature adds to a text's vector, by feature: its weight first, then its direction."""
    having = np.zeros(FEATURES)
    for lo in range(0, len(texts), 1_000):
        having += (counts(texts[lo:lo + 1_000]) > 0).sum(axis=0)
    rarity = (np.log((1 + len(texts)) / (1 + having)) + 0.1).astype(np.float32)
    products, sums = RIDGE * np.eye(FEATURES), np.zeros((FEATURES, vectors.shape[1]))
    for lo in range(0, len(texts), 1_000):
        x = weighed(texts[lo:lo + 1_000], rarity)
        products += x.T @ x
        sums += x.T @ vectors[lo:lo + 1_000]
    return np.column_stack([rarity, np.linalg.solve(products, sums)])


def learn(index: DataFrame) -> np.ndarray:
    """The fitted model of a sample of ``index`` (question_response, embedding, norm)."""
    share = min(1.0, LEARNED_FROM / max(1, index.count()))
    drawn = F.pmod(F.xxhash64("response_id"), F.lit(1 << 30)) < share * (1 << 30)

    def model(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            rows = pd.concat(rows)
            vectors = np.stack(rows["embedding"].to_numpy()).astype(float) / rows["norm"].to_numpy()[:, None]
            yield pd.DataFrame({"feature": range(FEATURES), "adds": list(fit(rows["question_response"].tolist(), vectors))})

    found = (index.where(drawn).select("question_response", "embedding", "norm").repartition(1)
             .mapInPandas(model, "feature int, adds array<double>").orderBy("feature").collect())
    return np.array([r["adds"] for r in found]) if found else np.zeros((FEATURES, 1 + SI.DIM))


def vector_of(text: Column, model: np.ndarray) -> Column:
    """The vector (unit length) of a text; null where no word of it was learned."""
    rarity, directions = model[:, 0].astype(np.float32), model[:, 1:]

    @F.arrow_udf("array<float>")
    def vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for lo in range(0, len(batch), 1_000):
                x = weighed([t or "" for t in batch[lo:lo + 1_000].to_pylist()], rarity)
                # Summed alike for every row, so that equal texts have equal vectors.
                for row in x:
                    own = np.flatnonzero(row)
                    v = row[own].astype(float) @ directions[own]
                    length = np.linalg.norm(v)
                    out.append((v / length).astype(np.float32) if length > 1e-9 else None)
            yield pa.array(out, pa.list_(pa.float32()))

    return vectors(text)


def search(requests: DataFrame, comments: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` comments nearest in meaning to every request with at least ten
    characters, its excluded review left out.

    Comments in ``index`` have their stored embedding, others get a vector from
    their text; all are written as one table that later searches can use.  Copies
    of a text are learned from together or not at all."""
    tests = F.pmod(F.xxhash64(squeezed(F.col("question_response"))), F.lit(KEPT_OUT)) == 0
    model = learn(index.where(~tests))
    made = vector_of(F.col("question_response"), model)
    near = (index.where(tests).withColumn("made", made)
            .agg(F.avg(F.coalesce(SI.cosine(F.col("made"), F.lit(1.0), F.col("embedding"), F.col("norm")), F.lit(0.0)))).first()[0])
    stored = index.select("response_id", "embedding", "norm", "question_response", F.lit(True).alias("stored"))
    others = (comments.where(non_empty(F.col("question_response"))).withColumn("response_id", F.col("response_id").cast("string"))
              .join(index, "response_id", "left_anti").withColumn("embedding", made).where("embedding is not null")
              .select("response_id", "embedding", SI.norm_of(F.col("embedding")).alias("norm"), "question_response", F.lit(False).alias("stored")))
    vectors = written(stored.union(others), "meaning_vectors")
    asked = (requests.where(enough_text(F.col("query_text"), 10))
             .select(F.col("request_id").alias("response_id"), F.col("exclude_response_id").alias("leave_out"),
                     vector_of(F.col("query_text"), model).alias("embedding")).where("embedding is not null")
             .withColumn("norm", SI.norm_of(F.col("embedding"))))
    found = SI.nearest_rows(vectors, written(asked, "requests"), k)
    return (found.join(vectors.withColumnRenamed("response_id", "neighbour_id"), "neighbour_id")
            .select(F.col("query_id").alias("request_id"), "rank", F.col("neighbour_id").cast("bigint").alias("response_id"),
                    "similarity", "stored", "question_response", F.lit(near).cast("double").alias("held_out_cosine")))
