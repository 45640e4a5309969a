"""Language profiles: held-out accuracy, and texts without a language."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from labelaudit.llm import language as L
from labelaudit.llm.batches import blocks
from labelaudit.llm.language import document_languages, language, learn
from tests.llm.made_up import languages

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_texts_get_their_language(spark):
    rows = languages()
    prototypes = learn(spark.createDataFrame(rows[:160] + [(-1, "no label", None), (-2, None, "aa")], SCHEMA))
    assert list(prototypes) == ["aa", "bb", "cc"]
    got = spark.createDataFrame(rows[160:], SCHEMA).select("lang", language(F.col("text"), prototypes).alias("p")).collect()
    assert all(r["p"]["lang"] == r["lang"] and 0 < r["p"]["score"] <= 1 for r in got)


def test_few_samples_and_repeats_teach_the_same(spark):
    df = spark.createDataFrame(languages(), SCHEMA)
    first, again = learn(df, per_language=20), learn(df.repartition(7), per_language=20)
    assert all(abs(first[k] - again[k]).max() < 1e-9 for k in first)


def test_copies_of_a_text_teach_once(spark):
    df = spark.createDataFrame(languages(), SCHEMA)
    copies = df.where("doc_id < 6").crossJoin(spark.range(300)).select(*df.columns)
    once, often = learn(df, per_language=20), learn(df.union(copies), per_language=20)
    assert list(once) == list(often) and all(abs(once[k] - often[k]).max() < 1e-9 for k in once)


def test_texts_without_letters_and_tables_without_languages(spark):
    prototypes = learn(spark.createDataFrame(languages(), SCHEMA))
    texts = [None, "", " \n", "12 34 !?", "́", "kalo " * 60_000, "日本語", "k"]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = [r["p"] for r in df.select("doc_id", language(F.col("text"), prototypes).alias("p")).orderBy("doc_id").collect()]
    assert [tuple(p) for p in got[:5]] == [("und", 0.0)] * 5
    assert got[5]["lang"] == "aa" and all(p["lang"] in prototypes for p in got[5:])
    assert learn(df) == {} and learn(df.limit(0)) == {}
    assert {r["p"]["lang"] for r in df.select(language(F.col("text"), {}).alias("p")).collect()} == {"und"}


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(t for _, t, _ in languages(40))
    whole = L.profiles([text, "kalo", None], L.Letters(256))
    monkeypatch.setattr(L, "PART", 500)
    assert all(len(p) <= 500 for p in L.parts_of(text)) and "".join(L.parts_of(text)) == text
    assert np.allclose((L.profiles([text, "kalo", None], L.Letters(256)) * whole).sum(axis=1), [1, 1, 0], atol=1e-3)


def test_blocks_are_bounded_by_rows_and_size():
    sizes = [5, 5, 1, 30, 0, 0, 0, 0, 9]
    assert [sizes[b] for b in blocks(sizes, 3, 10)] == [[5, 5], [1], [30], [0, 0, 0], [0, 9]]
    assert not list(blocks([], 3, 10))


def test_predictions_equal_a_plain_search(spark, tmp_path):
    """Every text gets the language whose texts' letter runs are most like its own,
    learned only from ids that are not held out."""
    rows = [(i, t, lang if i % 9 else None) for i, t, lang in languages(120)] + [(500, None, "aa"), (501, "12 3", "bb")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    letters, sums = L.Letters(L.DIM), {}
    held = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, _, _ in rows}

    def profile(text):
        out = np.zeros(L.DIM)
        for run in letters.runs_of(text):
            out += letters.runs(np.array([run]))[0]
        return out / np.linalg.norm(out)

    for i, t, lang in rows:
        if lang and t and not held[i] and i < 500:
            sums[lang] = sums.get(lang, 0) + profile(t)
    got = {r["doc_id"]: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert {i: r["held_out"] for i, r in got.items()} == held
    for i, t, _ in rows[:120]:
        cosines = {lang: profile(t) @ s / np.linalg.norm(s) for lang, s in sums.items()}
        assert got[i]["lang_pred"] == max(cosines, key=cosines.get) and abs(got[i]["score"] - max(cosines.values())) < 1e-5
    assert got[500]["lang_pred"] == got[501]["lang_pred"] == "und"
