"""Source divergence: which sources of a language use words unlike the others.

Every source and every language gives each common term a smoothed probability, a
whole number of billionths.  A probability depends on a term only through its
count, so terms are grouped into cells of equal counts, and differences are
worked out once per cell.  Distances between sources are sums over cells times
the number of terms in them.  The most telling terms of a source come from its
cells in order of their difference: cells are kept until they hold enough terms,
cells of equal difference are merged, and only those are expanded into terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.batches import text_table
from labelaudit.session import checkpointed

IN_DOCUMENTS, TOP = 30, 50
UNIT, SMOOTHING = 1_000_000_000, 5
# ASCII letters in lower case and all bytes of other characters; the rest parts terms.
FOLDED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
PIECE = 1 << 20  # bytes split at a time
HELD = 200_000  # distinct terms counted before they are passed on


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    at = 0
    while at < len(text):
        end = at + PIECE
        piece = text[at:end].translate(FOLDED)
        while end < len(text) and piece[-1] != 32:  # not within a term
            more = text[end:end + 256].translate(FOLDED)
            cut = more.find(b" ") + 1 or len(more)
            piece, end = piece + more[:cut], end + cut
        yield piece.split()
        at = end


def counted(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often some documents of a source have a
    term, and how many of them do.  Each source also has rows for the null term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, list[Counter]] = {}
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, having) in found.items():
                terms = [None, *n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                     pa.array([0, *map(having.__getitem__, n)], pa.int64())], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang, source, text in zip(langs, sources, batch.column(2).cast(pa.binary())):
                n, having = found.setdefault((lang, source), (Counter(), Counter()))
                before, seen = len(n), set()
                for terms in terms_of(text.as_py()):
                    n.update(terms)
                    seen.update(terms)
                having.update(seen)
                held += len(n) - before
                if held > HELD:
                    yield from rows()
                    found, held = {}, 0
        yield from rows()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def probability(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in ``total`` occurrences of ``kept`` terms, in billionths."""
    whole = "decimal(20,0)"
    share = F.call_function("div", (n + SMOOTHING).cast(whole) * F.lit(UNIT).cast("decimal(10,0)"),
                            (total + SMOOTHING * kept).cast(whole))
    return share + 1


def kept_counts(docs: DataFrame, in_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, source, term, n, lang_n, p, q) of terms that are common
    enough, with their probability in the source and in the language, and groups
    (lang, source, kept, zero): the number of those terms, and the probability
    that a source gives to those it never has (null without any term)."""
    # One exchange serves the sums per source and those per language.
    placed = counted(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    of_lang = Window.partitionBy("lang", "term")
    counts = (placed.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .select("lang", "source", "term", "n", F.sum("n").over(of_lang).alias("lang_n"), F.sum("docs").over(of_lang).alias("docs"))
              .where(F.col("term").isNull() | (F.col("docs") >= in_documents)).drop("docs"))
    counts = checkpointed(counts)
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = (counts.where("term is not null").groupBy("lang", "term").agg(F.max("lang_n").alias("n"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_size")))
    groups = checkpointed(sizes.join(langs, "lang", "left").fillna(0, ["kept"])
                          .withColumn("zero", F.when(F.col("kept") > 0, probability(F.lit(0), F.col("size"), F.col("kept")))))
    kept = (counts.where("term is not null").join(groups, ["lang", "source"])
            .select("lang", "source", "term", "n", "lang_n", probability(F.col("n"), F.col("size"), F.col("kept")).alias("p"),
                    probability(F.col("lang_n"), F.col("lang_size"), F.col("kept")).alias("q")))
    return kept, groups.select("lang", "source", "kept", "zero")


def distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): for every two sources of a language, the sum
    of differences over all kept terms.

    It starts from terms that neither source has.  Cells of either source add what
    its terms differ more than that, as if the other had none of them, and a join
    of the terms that both have sets those right."""
    sides = [groups.select("lang", F.col("source").alias(s), F.col("zero").alias(f"{s}_zero"), "kept") for s in "ab"]
    pairs = sides[0].join(sides[1].drop("kept"), "lang").where("a < b")
    none = pairs.select("lang", "a", "b", F.coalesce(F.expr("kept * abs(a_zero - b_zero)"), F.lit(0)).alias("value"))
    cells = kept.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("terms"))
    alone = [cells.withColumnRenamed("source", s).join(pairs, ["lang", s])
             .selectExpr("lang", "a", "b", f"terms * (abs(p - {o}_zero) - abs(a_zero - b_zero)) as value") for s, o in ("ab", "ba")]
    zeros = groups.select("lang", "source", "zero")
    rows = kept.select("lang", "source", "term", "p").join(zeros, ["lang", "source"])
    a, b = (rows.select("lang", "term", *[F.col(c).alias(n) for c, n in (("source", s), ("p", f"{s}_p"), ("zero", f"{s}_zero"))])
            for s in "ab")
    both = a.join(b, ["lang", "term"]).where("a < b").selectExpr(
        "lang", "a", "b", "abs(a_p - b_p) - abs(a_p - b_zero) - abs(b_p - a_zero) + abs(a_zero - b_zero) as value")
    found = none.union(alone[0]).union(alone[1]).union(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    order = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                              F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("o")
    return found.select("lang", "value", order).select("lang", "o.source", "o.item", "value")


def telling_terms(kept: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value, rank): the ``top`` terms that a source has more
    often than its language, by difference."""
    key = ["lang", "source"]
    value = F.col("p") - F.col("q")
    cells = kept.groupBy(*key, "n", "lang_n").agg(F.count(F.lit(1)).alias("terms"), F.first(value).alias("value"))
    values = cells.where("value > 0").groupBy(*key, "value").agg(F.sum("terms").alias("terms"))
    # At most ``top`` values can hold the first terms, which bounds what is summed up.
    best = Window.partitionBy(*key).orderBy(F.desc("value"))
    first = values.withColumn("at", F.row_number().over(best)).where(F.col("at") <= top)
    before = F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("terms")
    first = first.withColumn("before", before).where(F.col("before") < top).select(*key, "value", "before")
    found = kept.select(*key, "term", value.alias("value")).join(first, [*key, "value"])
    alike = Window.partitionBy(*key, "value").orderBy("term")
    ranked = found.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= top)
    return (ranked.withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= top)
            .select(*key, F.col("term").alias("item"), "value", "rank"))


def divergence(docs: DataFrame, in_documents: int = IN_DOCUMENTS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank) for the sources of every language.

    Part ``pair`` ranks the other sources of the language by their distance, part
    ``term`` the words that a source uses more than its language.  Terms are runs
    of letters and non-ASCII characters, with A-Z lower-cased; those in fewer than
    ``in_documents`` documents of a language are left out.  Ties are in the order
    of UTF-8.  Null languages, sources and texts are read as empty, repeated rows
    count again, and a source without terms is compared like others.
    """
    kept, groups = kept_counts(docs, in_documents)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = distances(kept, groups).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .union(telling_terms(kept, top).withColumn("part", F.lit("term")).select(columns)))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of every language differ, and by which words."""
    return divergence(text_table(spark, tables_dir, "documents"))
