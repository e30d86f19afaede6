"""The stages of the corpus pipeline on small tables.

All documents here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: list, ids: list | None = None, lang: str | None = None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def test_unlabelled_documents_stay_if_they_have_a_letter(spark):
    texts = ["river stone", None, "", "12 .. _", "über", "川の石"]
    for lang in (None, "en"):
        kept = corpus_pipeline.keep_known_languages(spark, documents(spark, texts, lang=lang), "")
        assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5]


def test_missing_languages_are_filled_in(spark):
    words = {"aa": "kato mira tolu nesa", "bb": "schrum pflang zwerk grost"}
    docs = documents(spark, [words[x] for x in ("aa", "bb") * 20]).withColumn(
        "lang", F.when(F.col("doc_id") < 30, F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb")))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {i: ("aa", "bb")[i % 2] for i in range(40)}
    given = docs.withColumn("lang", F.when(F.col("doc_id") == 0, "bb").otherwise(F.col("lang")))
    assert corpus_pipeline.keep_known_languages(spark, given, "").where("doc_id = 0").first()["lang"] == "bb"


def test_only_near_duplicates_are_dropped(spark):
    texts = ["the river runs past a stone house", "clouds over the quiet garden tomorrow", "seven trees walk slowly home",
             "nobody reads the old letters again", "a green boat waits below the bridge"]
    docs = documents(spark, [*texts, texts[0], texts[1], texts[1], texts[2]], [None, None, 7, 7, -1, 5, 9, 3, None])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = zip(texts, [5, 3, 7, 7, -1], strict=True)
    assert sorted(((r["text"], r["doc_id"]) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_stages_keep_further_columns_as_they_are(spark, tmp_path):
    words = "the river runs past a stone house and clouds hang over the quiet garden while seven trees walk slowly home again"
    docs = documents(spark, [words + " one", words + " two words", "nobody reads old letters"], [1, 2, None], "en").select(
        "*", F.when(F.col("doc_id") == 1, F.lit((1 << 60) + 1)).alias("hash"), F.lit("own").alias("n_words"),
        F.lit("own").alias("lang_pred"), F.lit("own").alias("bench_words"), F.array(F.lit("x"), F.lit(None)).alias("tags"),
        F.lit("2025-01-02 03:04:05.123456").cast("timestamp").alias("seen_at"), F.lit("1.20").cast("decimal(9,2)").alias("cost"),
        F.lit(None).cast("date").alias("day"), F.create_map(F.lit("k"), F.lit(1)).alias("notes"))
    spark.createDataFrame([(1, "absent words here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    want = sorted(docs.select(others).collect(), key=str)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert sorted(got.select(others).collect(), key=str) == want
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert cut == {1: words + " one", 2: "two words", None: "nobody reads old letters"}
