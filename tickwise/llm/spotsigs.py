"""Document fingerprints from spot signatures.

Very common words are anchors.  Each anchor and the content words that follow
it make one signature, so menus and other text without running sentences leave
hardly any trace.  A fingerprint is the set of a text's signatures; two are
compared by the share of signatures they have in common (Jaccard).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.ranges import order_key, with_range
from tickwise.llm.text import ALNUM_WORDS, Words, as_bytes, chunks, mix

CHAIN = 2                   # content words in a signature
GAP = 6                     # words without an anchor after which any word is one

#: Common English, German, French and Spanish words.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was were with
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pas pour que qui sur un une
al como con del el en es la las lo los no para por que se su un una y""".split()


def _anchor_hashes(anchors: tuple[str, ...]) -> np.ndarray:
    return np.unique(Words([" ".join(anchors).encode()], ALNUM_WORDS).hashes)


def signatures(texts: list[bytes], anchors: np.ndarray, chain: int = CHAIN) -> list[np.ndarray]:
    """Sorted distinct 32-bit signatures of each text.

    A chain that meets the text's end is shorter.  Before a text's first anchor
    and in long stretches without any, every word is an anchor, so only a text
    without words has no signature.
    """
    words = Words(texts, ALNUM_WORDS)
    anchor = np.isin(words.hashes, anchors)
    place = np.arange(len(words))
    latest = np.maximum.accumulate(np.where(anchor, place, -1)) if len(words) else place
    starts = anchor | (latest < np.maximum(words.first[words.text_of], place - GAP))
    content = np.flatnonzero(~anchor)
    following = np.searchsorted(content, np.flatnonzero(starts), side="right")
    value, owner = words.hashes[starts], words.text_of[starts]
    for i in range(chain):
        at = np.minimum(following + i, max(0, len(content) - 1))
        inside = following + i < len(content)
        if len(content):
            inside &= words.text_of[content[at]] == owner
            value = mix(value + np.where(inside, words.hashes[content[at]], np.uint64(i + 1)))
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    short = (value >> np.uint64(32)).astype("<u4")
    return [np.unique(short[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 without a look if their sizes rule out ``least``.

    Two empty sets are alike.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (small + large - common)


def as_text(marks: np.ndarray) -> str:
    return base64.b64encode(marks.tobytes()).decode()


def fingerprint_documents(docs: DataFrame, anchors: tuple[str, ...] = tuple(ANCHORS), chain: int = CHAIN) -> DataFrame:
    """(doc_id, signatures) of every row; NULL and wordless texts have an empty array."""
    known = _anchor_hashes(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts):
                marks = [m.astype(np.int64) for m in signatures(texts[a:b], known, chain)]
                yield pa.record_batch([batch.column("doc_id").slice(a, b - a), pa.array(marks, pa.list_(pa.int64()))],
                                      ["doc_id", "signatures"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, signatures array<long>")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different fingerprints that are at least ``least`` alike, with their members.

    Equal fingerprints are one class, named by its smallest doc_id; the result
    also has a row (a, a, 1.0) for each class, and ``members`` counts a's rows.
    Sets are partitioned by length: a set is compared with its own partition
    and the next, as longer ones can't be alike enough.  Within these, only
    sets that share one of their rarest signatures meet.
    """
    classes = (fingerprint_documents(docs).groupBy("signatures")
               .agg(F.min("doc_id").alias("id"), F.count("*").alias("members")))
    size = F.size("signatures")
    classes = classes.withColumn("part", F.floor(F.log(F.greatest(size, F.lit(1))) / -np.log(least)).cast("int"))
    spread = classes.select("id", "part", "signatures", F.explode("signatures").alias("mark"))
    counts = spread.groupBy("mark").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("uses", "mark"))
    # alike sets share one of the first size - ceil(least * size) + 1 signatures in a common order
    rare = (spread.join(counts, "mark").withColumn("rank", rank)
            .where(F.col("rank") <= size - F.ceil(least * size) + 1).select("id", "part", "mark", "signatures"))
    left = rare.withColumn("meets", F.explode(F.array(F.col("part"), F.col("part") + 1)))
    a, b = left.alias("a"), rare.alias("b")
    met = (a.join(b, (F.col("a.mark") == F.col("b.mark")) & (F.col("a.meets") == F.col("b.part"))
                  & ((F.col("a.part") < F.col("b.part")) | (F.col("a.id") < F.col("b.id")))
                  & (F.size("b.signatures") >= least * F.size("a.signatures"))
                  & (F.size("a.signatures") >= least * F.size("b.signatures")))
           .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), _jaccard("a.signatures", "b.signatures")
                   .alias("likeness")).where(F.col("likeness") >= least).distinct())
    own = classes.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("likeness"))
    return met.unionByName(own).join(classes.select(F.col("id").alias("a"), "members"), "a")


def _jaccard(a: str, b: str) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def _compare(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Compare each text of a range, in descending order, with its edited form and the next text."""
    held = None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "is_end")), strict=True))
        for i in range(0, len(rows), 100):
            part = ([held] if held else []) + [(d, t or "", end) for d, t, end in rows[i:i + 100]]
            held = part[-1]
            if len(part) > 1:
                yield _compared(part, anchors)


def _compared(part: list[tuple], anchors: np.ndarray) -> pa.RecordBatch:
    from hashlib import sha256

    texts = [t for _, t, _ in part]
    edited = []
    for text, following in zip(texts, texts[1:], strict=False):
        cut = len(text) // 3
        edited.append((text[:len(text) - cut] + following[:cut]).encode())
    whole = [t.encode() for t in texts]
    marks = [m for a, b in chunks(whole + edited) for m in signatures((whole + edited)[a:b], anchors)]
    own, changed = marks[:len(texts)], marks[len(texts):]
    return pa.RecordBatch.from_pandas(pd.DataFrame({
        "doc_id": pd.array([d for d, _, _ in part[:-1]], "Int64"),
        "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [sha256(t).hexdigest() for t in edited],
        "fingerprint": [as_text(m) for m in own[:-1]],
        "edited_fingerprint": [as_text(m) for m in changed],
        "near_edited": [likeness(a, b) for a, b in zip(own, changed, strict=False)],
        "near_next": [likeness(a, b) for a, b in zip(own, own[1:], strict=False)],
    }), preserve_index=False)


def edit_robustness(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """How much of each fingerprint survives an edit, next to its likeness to another text.

    The edit puts the beginning of the next document, in descending order of
    doc_id, in place of the text's last third; the first document follows the
    last.  NULL texts count as empty, NULL ids come last, and rows with one id
    are ordered by text.  An empty table gives an empty result.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = with_range(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ranges)
    # every range also gets the document that follows its last one: the next lower range's first
    key = order_key()
    tops = {r["range_no"]: r["top"] for r in placed.groupBy("range_no").agg(F.max(key).alias("top")).collect()}
    filled = sorted(tops)
    target = {tops[r]: filled[(i + 1) % len(filled)] for i, r in enumerate(filled)}
    if not target:
        return docs.sparkSession.createDataFrame([], _COMPARED)
    to = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])
    ends = (placed.where(key.isin(list(target))).groupBy("doc_id").agg(F.max(F.coalesce("text", F.lit(""))).alias("text"))
            .select(to[key].alias("range_no"), "doc_id", "text", F.lit(True).alias("is_end")))
    rows = placed.select("range_no", "doc_id", "text", F.lit(False).alias("is_end")).unionByName(ends)
    known = _anchor_hashes(tuple(ANCHORS))
    return (rows.repartitionById(ranges, F.col("range_no"))
            .sortWithinPartitions("is_end", key.desc(), F.coalesce("text", F.lit("")).desc())
            .mapInArrow(lambda it: _compare(it, known), _COMPARED))


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
