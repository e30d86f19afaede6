"""Remove word sequences that occurred before, anywhere in the corpus.

Texts are cut into non-overlapping blocks of words, and every rolling window of
a block's length is looked up among them.  A sequence of two blocks' length or
more always contains a whole block of its earlier occurrence, so what has no
hit has no repeat.  The hits are extended to whole sequences, and these are
compared over the corpus in document order.

Documents are handled in ranges of their id.  Ranges send arrays of distinct
hashes to slices of the hash space; answers are one bit per hash.  A range never
sends more than ``FAN_OUT`` parcels: in a large corpus they are put together
with those of neighbouring ranges and sorted into finer slices on the way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tickwise.llm.ranges import LOWEST, with_range
from tickwise.llm.text import WHITESPACE_WORDS, Words, chunks, cover

WINDOW = 20                 # words that make a repeated passage
RANGE_ROWS = 1500           # documents in a range
FAN_OUT = 4096              # parcels made from a range's hashes in one step; each still holds about a hundred


class _Range:
    """The words of one range of documents, in ascending order of doc_id."""

    def __init__(self, frame: pd.DataFrame, window: int):
        frame = frame.assign(__order=frame["doc_id"].fillna(LOWEST) if frame["doc_id"].hasnans else frame["doc_id"],
                             text=[(t or "").encode() for t in frame["text"]]).sort_values(["__order", "text"])
        self.frame, self.window, self.block = frame.reset_index(drop=True), window, (window + 1) // 2
        texts = list(frame["text"])
        parts = [Words(texts[a:b], WHITESPACE_WORDS) for a, b in chunks(texts)]
        sizes = np.concatenate([np.diff(p.first) for p in parts])
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.text_of = np.repeat(np.arange(len(sizes)), sizes)
        base = np.cumsum([0, *map(len, parts)])
        self.blocks_at, self.blocks = self._windows(parts, base, self.block)
        self.at, self.hashes = self._windows(parts, base, window)

    @staticmethod
    def _windows(parts: list[Words], base: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        found = [p.windows(n) for p in parts]
        return (np.concatenate([at + b for (at, _), b in zip(found, base, strict=False)]),
                np.concatenate([h for _, h in found]))

    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct block-long windows with two marks: 1 if one is a block, 2 if there are several; and where each is."""
        values, inverse, counts = np.unique(self.blocks, return_inverse=True, return_counts=True)
        aligned = (self.blocks_at - self.first[self.text_of[self.blocks_at]]) % self.block == 0
        marks = (counts > 1).astype(np.uint64) * np.uint64(2)
        marks[inverse[aligned]] |= np.uint64(1)
        return values & ~np.uint64(3) | marks, inverse

    def candidates(self, hit: np.ndarray) -> np.ndarray:
        """Indexes of the whole windows around block-long windows that were hit."""
        near = np.zeros(len(self.text_of) + 1, np.int64)
        near[self.blocks_at[hit] + 1] = 1
        near = np.cumsum(near)
        return np.flatnonzero(near[self.at + self.window - self.block + 1] > near[self.at])

    def firsts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct chosen windows, where each is, and which of them repeat an earlier one in the range."""
        values, inverse = np.unique(self.hashes[chosen], return_inverse=True)
        order = self.frame["__order"].to_numpy()
        place = np.searchsorted(order, order[self.text_of[self.at[chosen]]])    # rows with one id are one document
        start = self.at[chosen] - self.first[self.text_of[self.at[chosen]]]
        key = (place.astype(np.int64) << 40) + start
        low = np.full(len(values), np.iinfo(np.int64).max)
        np.minimum.at(low, inverse, key)
        return values, inverse, key > low[inverse]


def _parcels(range_no: int, values: np.ndarray, slices: int, step: int, width: type) -> pd.DataFrame:
    """Cut sorted hashes by their top bits into one parcel for each slice."""
    bounds = np.searchsorted(values, (np.arange(1, slices, dtype=np.float64) * (2.0 ** 64 / slices)).astype(np.uint64))
    parts = np.split(values, bounds)
    return pd.DataFrame([(range_no, i, step, _narrow(p, width)) for i, p in enumerate(parts) if len(p)],
                        columns=["range_no", "slice", "step", "data"])


def _narrow(values: np.ndarray, width: type) -> bytes:
    """For probes 30 bits below the sliced ones and the two marks; a rare mix-up only adds a candidate."""
    if width is np.uint32:
        values = (values >> np.uint64(10)) & np.uint64(0xFFFFFFFC) | values & np.uint64(3)
    return values.astype(width).tobytes()


_PARCEL = "range_no int, slice int, step int, data binary"


def _answer(frame: pd.DataFrame, judge, width: type) -> pd.DataFrame:
    """Judge all parcels of a slice together and give each its bits back."""
    frame = frame.sort_values("range_no")
    parts = [np.frombuffer(d, width) for d in frame["data"]]
    bits = np.split(judge(np.concatenate(parts)), np.cumsum([len(p) for p in parts])[:-1])
    return frame.assign(data=[np.packbits(b).tobytes() for b in bits])


def _route(ranges: int, fan_out: int) -> tuple[int, int, int]:
    """(slices a range sends to, steps that refine them, finer slices made of one by a step)."""
    wanted = max(1, ranges // 3)
    slices, steps = min(wanted, fan_out), 0
    while slices * fan_out ** steps < wanted:
        steps += 1
    return slices, steps, int(np.ceil((wanted / slices) ** (1 / steps))) if steps else 1


def _exchange(parcels: DataFrame, judge, width: type, slices: int, steps: int, split: int, fan_out: int) -> DataFrame:
    """The answers to all parcels, judged in slices refined ``steps`` times."""
    if not steps:
        return parcels.groupBy("slice").applyInPandas(lambda f: _answer(f, judge, width), _PARCEL)

    def sort_out(number: int, frame: pd.DataFrame) -> tuple[np.ndarray, list, np.ndarray, np.ndarray]:
        """Hashes in the order of their ranges, how many each range has, their order by finer slice, and its bounds."""
        parts = [np.frombuffer(d, width) for d in frame["data"]]
        values = np.concatenate(parts)
        edges = ((number * split + np.arange(1, split)) * (2.0 ** 64 / (slices * split))).astype(np.uint64)
        finer = np.searchsorted(edges, values, side="right")
        order = np.argsort(finer, kind="stable")
        return values, [len(p) for p in parts], order, np.searchsorted(finer[order], np.arange(split + 1))

    def forward(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        values, _, order, bounds = sort_out(key[1], frame.sort_values("range_no"))
        return pd.DataFrame([(key[0], key[1] * split + i, frame["step"].iloc[0], values[order[a:b]].tobytes())
                             for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a],
                            columns=["range_no", "slice", "step", "data"])

    def back(key: tuple, frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("range_no")
        values, sizes, order, bounds = sort_out(key[1], frame)
        bits = np.empty(len(values), bool)
        for number, data in zip(answers["slice"] - key[1] * split, answers["data"], strict=True):
            own = order[bounds[number]:bounds[number + 1]]
            bits[own] = np.unpackbits(np.frombuffer(data, np.uint8), count=len(own))
        return frame.assign(data=[np.packbits(b).tobytes() for b in np.split(bits, np.cumsum(sizes)[:-1])])

    together = parcels.groupBy(F.floor(F.col("range_no") / fan_out).cast("int").alias("bag"), "slice")
    answers = _exchange(together.applyInPandas(forward, _PARCEL), judge, width, slices * split, steps - 1, split, fan_out)
    return together.cogroup(answers.groupBy("range_no", F.floor(F.col("slice") / split).cast("int").alias("coarse"))
                            ).applyInPandas(back, _PARCEL)


def _blocks_hit(probes: np.ndarray) -> np.ndarray:
    """Windows that occur more than once, at least once as a block."""
    order = np.argsort(probes >> 2, kind="stable")
    ranked = probes[order]
    starts = np.flatnonzero(np.diff(ranked >> 2, prepend=~ranked[:1] >> 2))
    counts = np.diff(np.append(starts, len(ranked)))
    marks = np.bitwise_or.reduceat(ranked & 3, starts)
    out = np.empty(len(probes), bool)
    out[order] = np.repeat((marks & 1 > 0) & ((marks & 2 > 0) | (counts > 1)), counts)
    return out


def _seen_before(hashes: np.ndarray) -> np.ndarray:
    """Windows that an earlier range has too; parcels come in the order of ranges."""
    order = np.argsort(hashes, kind="stable")
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return out


def _bits(answers: pd.DataFrame, step: int, values: np.ndarray, slices: int) -> np.ndarray:
    """Put a range's answers back together in the order of its distinct hashes."""
    found = dict(zip(answers["slice"][answers["step"] == step], answers["data"][answers["step"] == step], strict=True))
    bounds = np.searchsorted(values, (np.arange(1, slices, dtype=np.float64) * (2.0 ** 64 / slices)).astype(np.uint64))
    sizes = np.diff([0, *bounds, len(values)])
    return np.concatenate([np.unpackbits(np.frombuffer(found[i], np.uint8), count=n).astype(bool) if n else
                           np.zeros(0, bool) for i, n in enumerate(sizes)])


def remove_repeats(docs: DataFrame, window: int = WINDOW, range_rows: int = RANGE_ROWS,
                   fan_out: int = FAN_OUT) -> DataFrame:
    """Cut from each text the words of every ``window``-word run that also starts earlier.

    Earlier means a smaller doc_id, or the same one and an earlier start; all
    runs are judged on the texts as given.  Returns ``docs`` with ``text`` cut
    and new columns ``n_words`` and ``n_removed``.  Words are separated by ASCII
    white space; the kept ones stay as they are, with the white space between
    them where nothing was cut.  A NULL text stays NULL and has no words.  Rows
    that share a doc_id count as one document and don't repeat each other from
    the same start; NULL ids come first.  Columns already called ``n_words`` or
    ``n_removed`` are replaced.
    """
    ranges = max(1, -(-docs.count() // range_rows))
    slices, steps, split = _route(ranges, fan_out)
    width = np.uint64 if steps else np.uint32       # finer slices need the whole hash
    # all steps read the same columns, so that the texts are shuffled once for all of them
    docs = docs.drop("n_words", "n_removed")
    texts = with_range(docs, ranges, name="__range").withColumn("__missing", F.col("text").isNull())

    def send_blocks(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return _parcels(key[0], _Range(frame, window).probes()[0], slices, 1, width)

    def send_windows(key: tuple, frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if frame.empty:
            return pd.DataFrame(columns=["range_no", "slice", "step", "data"])
        own = _Range(frame, window)
        probes, inverse = own.probes()
        chosen = own.candidates(_bits(answers, 1, probes, slices)[inverse])
        return _parcels(key[0], own.firsts(chosen)[0], slices, 2, np.uint64)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        # only what is needed passes through pandas, which would round large numbers beside a NULL
        frame = rows.select(["doc_id", "text", "__missing"]).to_pandas()
        own, answers = _Range(frame.assign(__row=np.arange(len(frame))), window), answers.to_pandas()
        probes, inverse = own.probes()
        chosen = own.candidates(_bits(answers, 1, probes, slices)[inverse])
        values, inverse, repeated = own.firsts(chosen)
        repeated |= _bits(answers, 2, values, slices)[inverse]
        gone = cover(own.at[chosen[repeated]], window, len(own.text_of))
        n_words = np.diff(own.first)
        text = [None if missing else _without(t, gone[a:b]) for t, missing, a, b in zip(
            own.frame["text"], own.frame["__missing"], own.first, own.first[1:], strict=False)]
        new = {"text": pa.array(text, rows.schema.field("text").type), "n_words": pa.array(n_words),
               "n_removed": pa.array(np.add.reduceat(np.append(gone, False), own.first[:-1], dtype=np.int64) * (n_words > 0))}
        kept = rows.take(pa.array(own.frame["__row"]))
        # Spark compares the types with its own, down to the time zone and the names inside lists
        return pa.table({f.name: new[f.name] if f.name in new else kept[f.name].cast(to_arrow_type(f.dataType))
                         for f in result})

    probes = texts.groupBy("__range").applyInPandas(send_blocks, _PARCEL)
    hits = _exchange(probes, _blocks_hit, width, slices, steps, split, fan_out)
    windows = texts.groupBy("__range").cogroup(hits.groupBy("range_no")).applyInPandas(send_windows, _PARCEL)
    repeats = _exchange(windows, _seen_before, np.uint64, slices, steps, split, fan_out)
    result = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return texts.groupBy("__range").cogroup(
        hits.unionByName(repeats).groupBy("range_no")).applyInArrow(cut, result)


def _without(text: bytes, gone: np.ndarray) -> str:
    """The text without the marked words; where some were cut, one space stays."""
    if not gone.any():
        return text.decode()
    words = Words([text], WHITESPACE_WORDS)
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1, append=1))
    return b" ".join(text[words.starts[a]:words.ends[b - 1]]
                     for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
