"""Clean a corpus in stages and encode it for training.

Each stage is ``(spark, docs, root) -> DataFrame``; its result is written and
read again as the next stage's documents.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import contamination, languages, pieces, repeats, simhash
from tickwise.llm.queries import read, tokenizer_file
from tickwise.session import materialize


def pack(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one struct of the other columns, so that none of them clashes with what a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def unpack(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text as it is now."""
    return packed.select(*[F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any language (NULL or letterless texts) and label the unlabelled rest.

    A missing ``lang`` becomes the language that the text was found to be in; given ones stay.  Without a labelled
    document no language can be told, so every text with a letter stays as it is.
    """
    model = languages.learn_languages(docs)
    if not model.languages:
        return docs.where(languages.has_letter())
    found = languages.identify_language(pack(docs), model)
    labelled = F.coalesce(F.col("document.lang"), F.col("lang_pred"))
    return unpack(found.where(F.col("lang_pred") != languages.UNDETERMINED).withColumn(
        "document", F.col("document").withField("lang", labelled)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Rows are told apart by a key of their own, as a doc_id may be missing or repeated.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    ids = rows.select("row", F.col("document.doc_id").alias("own_id"))
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    first = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "row")).alias("first")))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has, and count the characters anew."""
    cut = unpack(repeats.remove_repeats(pack(docs)), docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a notable share of benchmark passages."""
    marked = contamination.mark_passages(pack(docs), read(spark, root, "benchmark"))
    return unpack(marked.where(~contamination.is_contaminated()), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_copies", drop_benchmark_copies),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
