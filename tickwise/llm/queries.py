"""Corpus jobs over a folder of landed tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    chats,
    contamination,
    divergence,
    exact_copies,
    languages,
    lexical_search,
    main_text,
    pieces,
    quality,
    repeats,
    simhash,
    spotsigs,
    token_files,
)
from tickwise.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as sequence files and check them by reading back."""
    files = token_files.write_token_files(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_documents(files)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    marked = contamination.mark_passages(read(spark, root, "documents").select("doc_id", "text"),
                                         read(spark, root, "benchmark"))
    return marked.select("doc_id", F.col("bench_words").alias("n_words"), contamination.hit_words().alias("n_hit"),
                         F.size("bench_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("bench_items", ","), 256).alias("items_sha256"),
                         contamination.is_contaminated().alias("contaminated"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = pieces.encode_pieces(read(spark, root, "documents").select("doc_id", "text"), model).drop("text")
    digests = ids.withColumn("n_tokens", F.size("piece_ids").cast("long")).withColumn(
        "ids_sha256", F.sha2(pieces.ids_text(), 256))
    return pieces.decode_pieces(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages seen earlier are cut."""
    cut = repeats.remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def _held_out() -> Column:
    """Every fifth document, by a checksum of its id, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from labelled ones that aren't held out."""
    docs = read(spark, root, "documents")
    model = languages.learn_languages(docs, ~_held_out())
    found = languages.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from labelled ones that aren't held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, read(spark, root, "labels"), ~_held_out())
    scored = quality.score_quality(docs, model, "score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def fingerprint_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and what an edit leaves of them."""
    return spotsigs.edit_robustness(read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages, main_text.learn_pages(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """All conversations as chat text, without snapshots of longer ones."""
    return chats.render_conversations(read(spark, root, "conversations"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which row of each group stays."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    hashed = docs.withColumn("text_sha256", F.sha2(exact_copies.single_spaced(), 256))
    return exact_copies.find_exact_copies(hashed).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How the words of each source differ from its language's and other sources'."""
    return divergence.source_divergence(read(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item's words best."""
    found = lexical_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")
