"""URL filter: fixed rules first, a character language model for the rest.

Two variable-order Markov models are counted, one over the URLs that rules
allow and one over those that they block.  The probability of a character after
the longest context is smoothed with that after the next shorter one, down to a
uniform distribution.  A URL without a rule is judged by the difference of its
log-likelihoods per character, against a threshold that is calibrated on URLs
left out of the counts.

The models are a table with a row for every distinct context and character, so
they grow with the URLs and no machine holds them.  URLs are scored in small
parts, each joined with the rows that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.session import checkpointed
from labelaudit.sources.tables import table_path

# (verdict, host, path); a rule fits its host and every subdomain, for paths that start with its path.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
ORDER = 6
# The 256 bytes and the start of a URL.  A gram is a byte after its context of ORDER symbols, as one number with the byte last.
SYMBOLS = 257
# At most 2 ** PART_BITS URLs are scored together.
PART_BITS = 12
# Weight of the next shorter context, in characters seen.
SMOOTHING = 1.0
STEP = 0.02  # of the scores among which the threshold is sought
SIDES = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def with_rules(pages: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` (id, url) plus host, path, and the rule (as host and path) and
    verdict of the longest rule that fits, null where none does."""
    host, path = host_and_path(F.col("url"))
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == h) | F.endswith("host", F.lit("." + h))) & F.startswith("path", F.lit(p))
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return (pages.select("id", "url", host.alias("host"), path.alias("path")).withColumn("found", found)
            .select("id", "url", "host", "path", "found.rule", "found.verdict"))


def grams_of(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of all ``urls``, and its URL."""
    data = [(u or "").encode() for u in urls]
    row = np.repeat(np.arange(len(data)), [len(d) for d in data])
    at = np.arange(len(row)) + ORDER * (row + 1)
    text = np.zeros(len(row) + ORDER * (len(data) + 1), np.int64)
    text[at] = np.frombuffer(b"".join(data), np.uint8).astype(np.int64) + 1
    grams = np.zeros(len(row), np.int64)
    for k in range(ORDER, -1, -1):
        grams = grams * SYMBOLS + text[at - k]
    return grams, row


def counted(rows: DataFrame) -> DataFrame:
    """(part, gram, allow, block): the grams of each part of ``rows`` (part, url,
    teaches), and how often URLs that teach either side have them.  A part's gram
    can have several rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, urls in batch.groupby("part"):
                grams, row = grams_of(urls["url"].tolist())
                gram, at = np.unique(grams, return_inverse=True)
                seen = {side: np.bincount(at, (urls["teaches"] == side).to_numpy(bool)[row], len(gram)).astype(np.int64)
                        for side in SIDES}
                yield pd.DataFrame({"part": part, "gram": gram, **seen})

    return rows.select("part", "url", "teaches").mapInPandas(count, "part long, gram long, allow long, block long")


def log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio) for every distinct gram of ``grams`` (gram, allow, block): the
    difference of the logarithms of its byte's probability under both models.

    Probabilities after contexts of each length build on those of the next shorter
    one.  A gram has at most 257 longer ones and a context 256 bytes after it, so
    no key of these joins and windows is large.
    """
    sums = [F.sum(side).alias(side) for side in SIDES]
    counts = checkpointed(grams.groupBy("gram").agg(*sums))
    shorter = None
    for k in range(ORDER + 1):
        level = counts if k == ORDER else counts.groupBy((F.col("gram") % SYMBOLS ** (k + 1)).alias("gram")).agg(*sums)
        context = Window.partitionBy(F.expr(f"gram div {SYMBOLS}"))
        level = level.select("gram", *SIDES, *[F.sum(side).over(context).alias(f"all_{side}") for side in SIDES])
        if shorter is not None:
            level = level.withColumn("rest", F.col("gram") % SYMBOLS ** k).join(shorter, "rest")
        p = [(F.col(side) + SMOOTHING * (F.lit(1 / 256) if shorter is None else F.col(f"p_{side}")))
             / (F.col(f"all_{side}") + SMOOTHING) for side in SIDES]
        shorter = level.select(F.col("gram").alias("rest"), *[x.alias(f"p_{side}") for x, side in zip(p, SIDES)])
    return shorter.select(F.col("rest").alias("gram"), (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def likelihood_ratios(urls: list[str | None], gram: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Difference of the log-likelihoods under both models, per byte; ``gram``
    is sorted and holds every gram of ``urls``.  0 for null and empty URLs."""
    grams, row = grams_of(urls)
    total = np.bincount(row, ratio[np.searchsorted(gram, grams)], len(urls))
    return total / np.maximum(1, np.bincount(row, minlength=len(urls)))


def scored(rows: DataFrame) -> DataFrame:
    """``rows`` (stored; with part, url and teaches) plus the score of each URL;
    higher: more like what rules allow."""
    grams = counted(rows)
    known = grams.select("part", "gram").join(log_ratios(grams), "gram").select("part", "gram", "ratio")

    def score(urls: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("gram")
        found = likelihood_ratios(urls["url"].to_pylist(), known["gram"].to_numpy(), known["ratio"].to_numpy())
        return urls.append_column("score", pa.array(found, pa.float64()))

    schema = rows.withColumn("score", F.lit(None).cast("double")).schema
    return rows.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(score, schema)


def calibrated(tested: DataFrame) -> float:
    """The score that tells both sides of ``tested`` (score, verdict) apart
    with the least mean error rate; minus infinity if a side has no rows."""
    bins = F.round(F.least(F.greatest("score", F.lit(-20.0)), F.lit(20.0)) / STEP).cast("int").alias("bin")
    table = tested.groupBy(bins, "verdict").count().toPandas().pivot_table("count", "bin", "verdict", "sum", 0)
    if not set(SIDES) <= set(table.columns):
        return float("-inf")
    table = table.sort_index()
    allow, block = (table[side].to_numpy() / table[side].sum() for side in SIDES)
    errors = np.cumsum(allow) - allow + 1 - (np.cumsum(block) - block)  # of a threshold just below each bin
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    at = best[len(best) // 2]
    return float(table.index[max(at - 1, 0)] + table.index[at]) / 2 * STEP  # halfway to the next lower score


def judge(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """(id, url, host, path, rule, score, verdict) for every row of ``pages``:
    the verdict (allow or block) is the rule's, or else the language model's.

    Null URLs and URLs without ``://`` have an empty host and path, fit no rule
    and are judged by their characters; a null or empty URL scores 0.  Where no
    URL is allowed or none blocked by a rule, what has no rule is allowed.
    """
    rows = with_rules(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), rules)
    left_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    rows = checkpointed(rows.withColumn("part", F.shiftright(F.monotonically_increasing_id(), PART_BITS))
                        .withColumn("teaches", F.when(~left_out, F.col("verdict"))))
    rows = checkpointed(scored(rows))
    threshold = calibrated(rows.where(left_out & F.col("verdict").isNotNull()))
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return rows.select("id", "url", "host", "path", "rule", "score", F.coalesce("verdict", judged).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    found = judge(spark.read.parquet(table_path(tables_dir, "pages")))
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")
