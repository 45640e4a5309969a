"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, drawn from its code point, so
no alphabet has to be known.  A run of three letters is bound into one vector
by multiplying the letters' vectors after rotating each by its position, and a
text's profile is the sum (bundle) of the vectors of all its letter runs.  A
language's prototype is the sum of its documents' profiles at unit length; a
text gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.batches import blocks, pieces, text_table

DIM = 1_024
NGRAM = 3
UNKNOWN = "und"
# Distinct texts per language, about, that prototypes are learned from.
TRAIN_PER_LANGUAGE = 2_000
# Texts whose profiles are computed together, and distinct letter runs held as vectors at a time.
BLOCK, RUNS = 128, 2_048
PART = 1 << 20  # characters of a text, and of a block of texts, looked at together
LETTER = regex.compile(r"\p{L}")
IN_WORD = regex.compile(r"[\p{L}\p{M}]")


class Letters:
    """Random vectors of letters (by code point) and of runs of letters."""

    def __init__(self, dim: int):
        self.dim, self.rows = dim, {}
        self.table = np.empty((0, dim), np.int8)
        self.in_word = np.full(0x110000, -1, np.int8)  # whether a code point belongs to words; -1: not seen yet

    def vectors(self, points: np.ndarray) -> np.ndarray:
        new = [p for p in np.unique(points).tolist() if p not in self.rows]
        if new:
            drawn = [np.random.default_rng([7, p]).integers(0, 2, self.dim, np.int8) * 2 - 1 for p in new]
            self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, np.array(drawn, np.int8)])
        return self.table[[self.rows[p] for p in points.tolist()]]

    def runs_of(self, text: str) -> np.ndarray:
        """The runs of three letters of a text, packed 21 bits a letter; what
        stands between words counts as one blank."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(np.int64)
        for p in np.unique(points[self.in_word[points] < 0]).tolist():
            self.in_word[p] = bool(IN_WORD.match(chr(p)))
        points[self.in_word[points] == 0] = 32
        points = points[(points != 32) | (np.roll(points, 1) != 32) | (np.arange(len(points)) == 0)]
        return points[:-2] << 42 | points[1:-1] << 21 | points[2:]

    def runs(self, codes: np.ndarray) -> np.ndarray:
        """One bound vector for each letter run, packed 21 bits a letter."""
        bound = np.ones((len(codes), self.dim), np.int8)
        for i in range(NGRAM):
            bound *= np.roll(self.vectors(codes >> (21 * i) & 0x1FFFFF), i, axis=1)
        return bound


def parts_of(text: str) -> Iterator[str]:
    """A text in parts of bounded length, cut between words where it has any."""
    lo = 0
    while len(text) - lo > PART:
        cut = text.rfind(" ", lo + 1, lo + PART)
        cut = cut if cut > 0 else lo + PART
        yield text[lo:cut]
        lo = cut
    yield text[lo:]


def profiles(texts: list[str | None], letters: Letters) -> np.ndarray:
    """Unit-length profiles, one row a text; zero for a text without a letter."""
    out = np.zeros((len(texts), letters.dim), np.float32)
    for part in blocks([len(t or "") for t in texts], BLOCK, PART):
        own = texts[part]
        if len(own) > 1 or len(own[0] or "") <= PART:
            out[part] = bundles(own, letters)
        else:
            out[part] = sum(bundles([p], letters) for p in parts_of(own[0]))
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=out, where=length > 0)


def bundles(texts: list[str | None], letters: Letters) -> np.ndarray:
    """Sums of the vectors of all letter runs, one row a text."""
    runs = [letters.runs_of(t) if t else np.empty(0, np.int64) for t in texts]
    codes, at = np.unique(np.concatenate(runs), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(r) for r in runs])
    out = np.zeros((len(texts), letters.dim), np.float32)
    for lo in range(0, len(codes), RUNS):
        part = codes[lo:lo + RUNS]
        here = (at >= lo) & (at < lo + len(part))
        counts = np.bincount(row[here] * len(part) + at[here] - lo, minlength=len(texts) * len(part))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ letters.runs(part).astype(np.float32)
    return out


def learn(labelled: DataFrame, per_language: int = TRAIN_PER_LANGUAGE, dim: int = DIM) -> dict[str, np.ndarray]:
    """Prototype of every language in ``labelled`` (text, lang).  Rows without
    a language or a letter teach nothing, and copies of a text teach once.  Of a
    language with many texts, a repeatable random sample of about ``per_language``
    is read, so what a prototype costs does not grow with the corpus."""
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = Letters(dim), {}
        for batch in batches:
            found = profiles(batch["text"].tolist(), letters)
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + found[rows].sum(axis=0, dtype=np.float64)
        for lang, profile in sums.items():
            yield pd.DataFrame({"lang": lang, "pos": np.arange(dim), "x": profile})

    parts = known.where(draw < share[F.col("lang")]).select("lang", "text").distinct().mapInPandas(
        bundle, "lang string, pos int, x double")
    found = {}
    for lang, pos, x in parts.groupBy("lang", "pos").agg(F.sum("x")).collect():
        found.setdefault(lang, np.zeros(dim))[pos] = x
    return {lang: found[lang] / np.linalg.norm(found[lang]) for lang in sorted(found) if found[lang].any()}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """struct(lang, score) of a text column: the nearest language (ties to the
    first by name) and the cosine, cut at 0.  ``und`` and 0 for null, for texts
    without a letter, and where no language was learned."""
    names = [*prototypes, UNKNOWN]

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        towards = np.stack([*prototypes.values()], axis=1).astype(np.float32) if prototypes else np.empty((1, 0))
        letters = Letters(len(towards))
        for batch in pieces(batches):
            texts = batch.to_pylist()
            known = np.array([bool(prototypes and t and LETTER.search(t)) for t in texts], bool)
            best, score = np.full(len(texts), len(prototypes)), np.zeros(len(texts))
            if known.any():
                cosines = profiles(texts, letters) @ towards
                best, score = np.where(known, cosines.argmax(axis=1), best), np.where(known, cosines.max(axis=1).clip(0, 1), 0.0)
            yield pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(score)],
                                             ["lang", "score"])

    return nearest(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents, by a
    hash of the id, is held out from learning."""
    docs = text_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = learn(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
