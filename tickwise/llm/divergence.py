"""How the words of each source differ from those of its language and of other sources.

Word counts become shares in parts of a billion, smoothed by one occurrence per
word.  The difference of two shares ``p`` and ``q`` weighs ``(p - q)² / q``,
rounded down.  All arithmetic is on whole numbers.

The most telling words of a source come from skybands.  A word that is more
frequent in the source, rarer in the language and earlier in byte order than
another always ranks before it.  So a partition needs to keep only the words
that fewer than ``top`` others dominate in this way.  Kept words are merged and
thinned again, and only what is left is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import materialize

SCALE = 1_000_000_000       # shares are parts of this
MIN_DOCS = 3                # documents of a language that must hold a word
TOP = 200                   # telling words listed for each source
HELD_WORDS = 400_000        # distinct words a worker counts before it passes them on
PIECE_BYTES = 1 << 22       # text split into words at once
BUCKET_WORDS = 8192         # words compared at once for pairs of sources
BLOCK_SOURCES = 48          # sources compared at once
BAND_WORDS = 50_000         # words thinned at once
MERGED_BANDS = 16           # thinned sets merged at once

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased runs of ASCII letters and non-ASCII characters, in pieces of bounded size."""
    data, start = text.translate(_LETTERS), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word in each (lang, source); an empty word marks the pair."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def rows():
        for (lang, source), (seen, docs) in counts.items():
            words = [b"", *seen]
            n = len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([source] * n), pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array([0, *seen.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, seen)], pa.int64())],
                ["lang", "source", "word", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            distinct: set[bytes] = set()
            for words in _words(text):
                seen.update(words)
                distinct.update(words)
            docs.update(distinct)
        if sum(len(seen) for seen, _ in counts.values()) > HELD_WORDS:
            yield from rows()
    yield from rows()


def _share(n, total, words) -> Column:
    """``1 + floor(SCALE * (n + 1) / (total + words))``, exact for counts of any size."""
    wide = [F.expr(f"CAST({x} AS DECIMAL(19, 0))") for x in (n, total, words)]
    up = F.lit(SCALE).cast("decimal(10, 0)") * (wide[0] + F.lit(1).cast("decimal(1, 0)"))
    return F.floor(_div(up, wide[1] + wide[2])).cast("long") + 1


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _weight(p: str, q: str) -> Column:
    return _div((F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def skyband(n: np.ndarray, common: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Indices of the items that fewer than ``k`` others dominate.

    An item dominates another if its ``n`` is no lower, its ``common`` no higher
    and its ``order`` (all different) earlier.
    """
    at = np.lexsort((order, n, common))
    new = np.ones(len(at), bool)
    new[1:] = (n[at[1:]] != n[at[:-1]]) | (common[at[1:]] != common[at[:-1]])
    runs = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
    at = at[place < k]                          # items with equal counts dominate the later ones
    at = at[np.lexsort((order[at], -n[at], common[at]))]    # dominators come first
    kept = np.empty(0, at.dtype)
    for start in range(0, len(at), 512):
        part = at[start:start + 512]
        other = np.concatenate([kept, part])
        before = np.arange(len(other)) < len(kept) + np.arange(len(part))[:, None]
        dominated = before & (n[other] >= n[part][:, None]) & (order[other] < order[part][:, None])
        kept = np.concatenate([kept, part[dominated.sum(axis=1) < k]])
    return kept


def _thin(top: int):
    def thin(table: pa.Table) -> pa.Table:
        words = table["word"].combine_chunks().cast(pa.binary())
        order = np.empty(len(words), np.int64)
        order[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        return table.take(pa.array(skyband(table["n"].to_numpy(), table["lang_n"].to_numpy(), order, top)))

    return thin


def _telling_words(words: DataFrame, top: int) -> DataFrame:
    """The ``top`` words of each (lang, source) by weight, from merged skybands."""
    rows = words.where("p > lang_p").select("lang", "source", "word", "n", "lang_n", "p", "lang_p", "size")
    most = rows.agg(F.max("size")).first()[0] or 0
    bands = -(-most // BAND_WORDS)
    rows = rows.drop("size").withColumn("band", F.pmod(F.xxhash64("word"), F.lit(max(bands, 1))))
    while True:
        rows = rows.groupBy("lang", "source", "band").applyInArrow(_thin(top), rows.schema)
        if bands <= 1:
            break
        bands = -(-bands // MERGED_BANDS)
        rows = rows.withColumn("band", F.pmod("band", F.lit(bands)))
    return rows.select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"),
                       _weight("p", "lang_p").alias("value"))


def _pair_sums(table: pa.Table) -> pa.Table:
    """For each two sources of a group, the summed weights of its words beyond what absent words weigh."""
    rows = table.to_pandas()
    marks = rows[rows["word"].isna()]
    base, side = marks["p"].to_numpy(), marks["side"].to_numpy()
    rows = rows[rows["word"].notna()]
    place = {s: i for i, s in enumerate(marks["source"])}
    words, distinct = rows["word"].factorize()
    shares = np.repeat(base[:, None], len(distinct), axis=1)
    shares[rows["source"].map(place).to_numpy(np.int64), words] = rows["p"].to_numpy()
    one_block = table["low"][0] == table["high"][0]
    found = {"lang": [], "source": [], "item": [], "extra": []}
    names = marks["source"].to_numpy()
    for i, name in enumerate(names):
        others = np.flatnonzero(np.arange(len(names)) != i if one_block else side != side[i])
        q, q0 = shares[others], base[others]
        extra = ((shares[i] - q) ** 2 // q).sum(axis=1) - len(distinct) * ((base[i] - q0) ** 2 // q0)
        found["lang"] += [table["lang"][0].as_py()] * len(others)
        found["source"] += [name] * len(others)
        found["item"] += names[others].tolist()
        found["extra"] += extra.tolist()
    return pa.table(found, pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()),
                                      ("extra", pa.int64())]))


def _source_pairs(words: DataFrame, groups: DataFrame) -> DataFrame:
    """The weight of the difference between every two sources of a language.

    Sources and words are dealt into blocks, and each task compares the sources
    of two blocks on one bucket of words.  Words that neither source has all
    weigh the same, so they are added at the end by their number.
    """
    block = F.pmod(F.xxhash64("source"), "blocks")
    buckets = F.ceil(F.col("size") / BUCKET_WORDS)
    marks = groups.where("size > 0").select(
        "lang", "source", F.lit(None).cast("string").alias("word"), F.col("p0").alias("p"), "blocks",
        F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1)).alias("bucket"))
    cells = words.select("lang", "source", "word", "p", "blocks", F.pmod(F.xxhash64("word"), buckets).alias("bucket"))
    spread = (cells.unionByName(marks).withColumn("side", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("lang", "source", "word", "p", "bucket", "side", F.least("side", "other").alias("low"),
                      F.greatest("side", "other").alias("high")))
    sums = (spread.groupBy("lang", "bucket", "low", "high")
            .applyInArrow(_pair_sums, "lang string, source string, item string, extra long")
            .groupBy("lang", "source", "item").agg(F.sum("extra").alias("extra")))
    pairs = groups.join(groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0")), "lang").where(
        "source <> item")
    rest = F.when(F.col("size") > 0, F.coalesce("extra", F.lit(0)) + F.col("size") * _weight("p0", "q0")).otherwise(0)
    return pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", rest.alias("value"))


def source_divergence(docs: DataFrame, top: int = TOP, min_docs: int = MIN_DOCS) -> DataFrame:
    """Compare the words of each (lang, source) of ``docs`` (text, lang, source).

    A language keeps the words that at least ``min_docs`` of its documents hold.
    Returns lang, source, part, item, value and rank: part ``pair`` has every
    other source of the language by how much it differs, part ``term`` up to
    ``top`` words that the source uses more than the language does.  Equal values
    rank by item in byte order.  NULL in any column reads as an empty string, and
    a source without words is compared like any other.  Further columns are
    ignored.  An empty table gives an empty one.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    counts = materialize(texts.mapInArrow(_count, "lang string, source string, word string, n long, docs long")
                         .groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    known = (counts.where("word <> ''").groupBy("lang", "word").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= min_docs).drop("docs"))
    kept = materialize(counts.drop("docs").join(known, ["lang", "word"]))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.sum("lang_n").alias("lang_total"))
    sources = counts.where("word = ''").select("lang", "source")
    sizes = sources.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).alias("blocks"))
    groups = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sizes, "lang").fillna(
        0, ["total", "size", "lang_total"])
    groups = materialize(groups.withColumn("p0", F.when(F.col("size") > 0, _share("0", "total", "size"))))
    words = kept.join(groups, ["lang", "source"]).withColumns(
        {"p": _share("n", "total", "size"), "lang_p": _share("lang_n", "lang_total", "size")})
    found = _source_pairs(words, groups).unionByName(_telling_words(words, top))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(best_first)).where((F.col("part") == "pair") | (F.col("rank") <= top))
