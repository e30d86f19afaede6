"""Near-duplicates by 64-bit SimHash fingerprints, found by ball hashing.

Two fingerprints within a distance have a common neighbour within half of it.
Every fingerprint therefore stands for all its variants within that radius, and
fingerprints that share a variant are compared.  Variants are dealt out by a
few parity bits.  As flipping a bit changes one parity bit, a fingerprint is
sent only to the slices its variants fall into, and each slice makes its own
variants: the shuffle carries fingerprints, not variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import as_bytes
from tickwise.session import materialize

SHINGLE = 4                 # words
DISTANCE = 4                # bits
SEED = 42
SLICE_VARIANTS = 2_000_000  # variants a task compares at once
COMMON = 1000               # a fingerprint is common if more than one in so many rows have it


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it; no words give zero."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()        # ASCII only, as for all bytes
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    stops = (ends[shingle - 1:] - 1 if len(words) >= shingle else ends[-1:] - 1).tolist()
    starts = [0, *ends[:n - 1].tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        ones += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; NULL text gives zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in as_bytes(batch.column("text"))], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def _parity_groups(bits: int) -> list[list[int]]:
    """The positions behind each parity bit."""
    return [[p for p in range(64) if p % bits == g] for g in range(bits)]


def _parities(prints: np.ndarray, bits: int) -> np.ndarray:
    out = np.zeros(len(prints), np.int32)
    for g, group in enumerate(_parity_groups(bits)):
        mask = np.uint64(sum(1 << p for p in group))
        out |= (np.bitwise_count(prints & mask) & 1).astype(np.int32) << g
    return out


def _flips(bits: int, radius: int) -> dict[int, np.ndarray]:
    """All masks of up to ``radius`` flipped bits, by the change they make to the parity bits."""
    out: dict[int, list[int]] = {}
    for k in range(radius + 1):
        for flipped in combinations(range(64), k):
            change = 0
            for p in flipped:
                change ^= 1 << p % bits
            out.setdefault(change, []).append(sum(1 << p for p in flipped))
    return {c: np.array(m, np.uint64) for c, m in out.items()}


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links between ``n`` items to one from each linked item to its group's first."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            return np.flatnonzero(label != np.arange(n)), label[label != np.arange(n)]
        label = new


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that join all ``fingerprint`` values within ``distance`` bits.

    Every linked pair is joined by a path of links, each between fingerprints
    within the distance; pairs of a large group aren't listed one by one.
    """
    radius = (distance + 1) // 2
    distinct = prints.select("fingerprint").distinct()
    variants = sum(len(m) for m in _flips(1, radius).values())
    bits = min(24, max(5, int(np.ceil(np.log2(max(1, distinct.count() * variants / SLICE_VARIANTS))))))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        changes = list(_flips(bits, radius))
        for frame in frames:
            own = frame["fingerprint"].to_numpy().view(np.uint64)
            parity = _parities(own, bits)
            slices = np.concatenate([parity ^ c for c in changes])
            order = np.argsort(slices, kind="stable")
            numbers, starts = np.unique(slices[order], return_index=True)
            yield pd.DataFrame({"slice": numbers, "prints": [
                own[p % len(own)].tobytes() for p in np.split(order, starts[1:])]})

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(np.frombuffer(b"".join(frame["prints"]), np.uint64))
        away = _parities(own, bits) ^ key[0]
        made, owner = [], []
        for change, masks in _flips(bits, radius).items():
            at = np.flatnonzero(away == change)
            made.append((own[at, None] ^ masks).ravel())
            owner.append(np.repeat(at, len(masks)))
        made, owner = np.concatenate(made), np.concatenate(owner)
        if distance % 2:
            # two at a variant can be a bit too far apart, but one within the smaller half is near all of them
            order = np.lexsort((np.bitwise_count(own[owner] ^ made) > distance // 2, made))
            starts = np.flatnonzero(np.diff(made[order], prepend=~made[order[:1]]))
            first = np.repeat(order[starts], np.diff(np.append(starts, len(order))))
            a, b = owner[first[first != order]], owner[order[first != order]]
        else:
            order = np.argsort(made)
            same = np.flatnonzero(made[order[1:]] == made[order[:-1]])
            a, b = owner[order[same]], owner[order[same + 1]]
        near = np.bitwise_count(own[a] ^ own[b]) <= distance
        a, b = a[near], b[near]
        if distance % 2 == 0:       # then all that share a variant are near each other
            a, b = _forest(a, b, len(own))
        return pd.DataFrame({"a": own[a].view(np.int64), "b": own[b].view(np.int64)})

    return (distinct.mapInPandas(send, "slice int, prints binary")
            .groupBy("slice").applyInPandas(compare, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b), root being its component's smallest node.

    Alternates two steps that hang nodes on their smallest neighbour until
    nothing changes; the number of rounds grows with the logarithm of the size.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        """Hang all neighbours ``v`` of each ``u`` on the smallest of them and ``u``."""
        low = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        return pairs.join(low, "u")

    links_ = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct())
    before = None
    while True:
        both = links_.unionByName(links_.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
        hung = smallest(large.distinct())
        small = (hung.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(hung.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        links_ = materialize(small)
        state = links_.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            return links_.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links_.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        before = state


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over links of up to ``distance`` bits.  Texts
    without words, NULL included, have fingerprint zero and link like others.
    Rows without a doc_id take part; a group of only such rows has no component_id.
    """
    prints = materialize(add_fingerprints(docs, shingle))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("own_id"), F.count("*").alias("n_rows"))
    groups = materialize(components(links(prints, distance)))
    first = (groups.join(smallest, groups["node"] == smallest["fingerprint"]).groupBy("root")
             .agg(F.min("own_id").alias("group_id")))
    named = groups.join(first, "root").select(F.col("node").alias("fingerprint"), "group_id")
    ids = materialize(smallest.join(named, "fingerprint", "left").select(
        "fingerprint", "n_rows", F.coalesce("group_id", "own_id").alias("component_id")))
    # fewer than COMMON fingerprints can be common, so they can go to the rows instead of gathering them in one task
    is_common = F.col("n_rows") * COMMON > prints.count()
    common = F.broadcast(ids.where(is_common).drop("n_rows"))
    found = prints.join(common, "fingerprint").unionByName(
        prints.join(common, "fingerprint", "left_anti").join(ids.where(~is_common).drop("n_rows"), "fingerprint"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
