"""Find benchmark passages in training documents by winnowed fingerprints.

Benchmark items are cut into windows of consecutive words.  Of every document
the smallest k-gram hash in each run of neighbouring k-grams is kept
(winnowing); two texts that share a window share one of these hashes.  The
hashes are joined with those of the benchmark, and the hits are extended to
whole windows, which are joined with the benchmark's in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import ALNUM_WORDS, Words, as_bytes, chunks
from tickwise.session import materialize

WINDOW = 13                 # words that make a passage
GRAM = 6                    # words in a fingerprinted k-gram
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def winnow(texts: np.ndarray, hashes: np.ndarray, run: int) -> np.ndarray:
    """Indexes of the k-grams kept: the smallest of every ``run`` neighbours in one text."""
    if run == 1 or len(hashes) < run:
        return np.arange(len(hashes)) if run == 1 else np.zeros(0, np.int64)
    low = np.lib.stride_tricks.sliding_window_view(hashes, run)
    same = np.flatnonzero(texts[:len(low)] == texts[run - 1:])
    return np.unique(same + np.argmin(low[same], axis=1))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Parts of the batches with the words of their texts."""
    for batch in batches:
        texts = as_bytes(batch.column("text"))
        for a, b in chunks(texts):
            yield batch.slice(a, b - a), Words(texts[a:b], ALNUM_WORDS)


def _item_hashes(benchmark: DataFrame, window: int, gram: int | None = None) -> DataFrame:
    """(item_id, size, hash) of each item's windows, or of the k-grams in them.

    An item shorter than a window is one window of its own length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _in_chunks(batches):
            sizes = np.minimum(np.diff(words.first), window)
            for size in np.unique(sizes[sizes > 0]).tolist():
                at, hashes = words.windows(min(gram or size, size))
                own = sizes[words.text_of[at]] == size
                yield pa.record_batch([part.column("item_id").take(pa.array(words.text_of[at[own]])),
                                       pa.array(np.full(own.sum(), size, np.int32)), _longs(hashes[own])],
                                      ["item_id", "size", "hash"])

    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        run, "item_id string, size int, hash long")


def _fingerprints(texts: DataFrame, sizes: list[int], gram: int) -> DataFrame:
    """(text_key, at, hash) of the k-grams kept of each text, for windows of the given sizes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _in_chunks(batches):
            places, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for k in {min(gram, size) for size in sizes}:
                at, hashes = words.windows(k)
                kept = np.unique(np.concatenate([winnow(words.text_of[at], hashes, size - k + 1)
                                                 for size in sizes if min(gram, size) == k]))
                places.append(at[kept])
                values.append(hashes[kept])
            at, hashes = np.concatenate(places), np.concatenate(values)
            order = np.argsort(at, kind="stable")
            at = at[order]
            ends = pa.array(np.searchsorted(at, words.first).astype(np.int32))
            inside = pa.array((at - words.first[words.text_of[at]]).astype(np.int32))
            grams = pa.StructArray.from_arrays([inside, _longs(hashes[order])], ["at", "hash"])
            yield pa.record_batch([part.column("text_key"), pa.ListArray.from_arrays(ends, grams)], ["text_key", "grams"])

    return texts.mapInArrow(run, "text_key binary, grams array<struct<at:int,hash:long>>").select(
        "text_key", F.inline("grams"))


def _windows_around(texts: DataFrame, sizes: list[int], gram: int) -> DataFrame:
    """(text_key, start, end, hash) of all windows that contain a k-gram ``found`` in the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _in_chunks(batches):
            found = part.column("found")
            at = found.flatten().to_numpy() + np.repeat(words.first[:-1], found.value_lengths().to_numpy())
            for size in sizes:
                starts = np.unique((at[:, None] - np.arange(size - min(gram, size) + 1)).ravel())
                starts = starts[(starts >= 0) & (starts + size <= len(words))]
                starts = starts[words.text_of[starts] == words.text_of[starts + size - 1]]
                text = words.text_of[starts]
                inside = (starts - words.first[text]).astype(np.int32)
                yield pa.record_batch([part.column("text_key").take(pa.array(text)), pa.array(inside),
                                       pa.array(inside + np.int32(size)), _longs(words.range_hashes(starts, starts + size))],
                                      ["text_key", "start", "end", "hash"])

    return texts.mapInArrow(run, "text_key binary, start int, end int, hash long")


def _passages(texts: DataFrame, benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """(text_key, bench_spans, bench_items) of each different text that holds a benchmark window."""
    windows = materialize(_item_hashes(benchmark, window).groupBy("size", "hash").agg(F.collect_set("item_id").alias("items")))
    grams = materialize(_item_hashes(benchmark, window, gram).select("hash").distinct())
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]       # no more than ``window`` numbers
    found = materialize(_fingerprints(texts, sizes, gram).join(grams, "hash", "left_semi")
                        .groupBy("text_key").agg(F.collect_set("at").alias("found")))
    near = _windows_around(texts.join(found, "text_key").dropDuplicates(["text_key"]), sizes, gram)
    in_text = Window.partitionBy("text_key").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = (near.join(windows.select("hash", "items"), "hash")
            .withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("text_key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return materialize(runs.groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("bench_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("bench_items")))


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Add to ``docs`` what of the ``benchmark`` (item_id, text) each text holds.

    New columns: ``bench_words`` (its words), ``bench_spans`` (start and end word
    of every run of words inside a benchmark window) and ``bench_items`` (ids of
    items with a window in it, as sorted strings).  Words are lower-cased runs
    of ASCII letters, digits and non-ASCII characters.  A NULL text has no
    words; a benchmark item without words matches nothing, and one without an
    id marks words but isn't listed.  Columns already called like the new ones
    are replaced.

    Neither table passes through the driver.  The benchmark's hashes and the
    passages found are written first, so Spark knows their size: it sends small
    ones to the documents and shuffles hashes, or documents, only for large
    ones.  Copies of a text are looked at once.  ``docs`` is read three times.
    """
    docs = docs.drop("bench_words", "bench_spans", "bench_items")
    text_key = F.unhex(F.md5("text"))
    texts = docs.where(F.col("text").isNotNull()).select(text_key.alias("text_key"), "text")
    found = _passages(texts, benchmark, window, gram)
    return docs.join(found, text_key == found["text_key"], "left").drop(found["text_key"]).withColumns({
        "bench_words": F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"),
        "bench_spans": F.coalesce("bench_spans", F.array().cast("array<struct<start:int,end:int>>")),
        "bench_items": F.coalesce("bench_items", F.array().cast("array<string>"))})


def is_contaminated(share: int = 20):
    """Whether hit words make up at least one in ``share`` of a marked document."""
    return (hit_words() > 0) & (share * hit_words() >= F.col("bench_words"))


def hit_words():
    return F.aggregate("bench_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
