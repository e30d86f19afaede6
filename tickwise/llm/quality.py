"""Text quality from a small convolutional network over bytes.

Every byte is embedded, filters slide over overlapping chunks of the whole
text, each filter keeps its strongest answer (max-pooling), and a logistic
layer turns the answers into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.text import as_bytes, chunks

CELL = 8                    # bytes between chunk starts; a chunk is two cells
WIDTH = 6                   # numbers in a byte's embedding
FILTERS = 24
SAMPLE = 1500               # labelled texts learned from, per label
SAMPLE_BYTES = 12 << 20     # and their size together
PASSES = 6


class ByteNetwork:
    """The network and its training; ``fit`` is repeatable for the same texts."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = 1 / np.sqrt(2 * CELL * WIDTH)
        self.weights = {
            "bytes": rng.normal(0, 1, (256, WIDTH)).astype(np.float32),
            "filters": rng.normal(0, scale, (2 * CELL * WIDTH, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.3, FILTERS).astype(np.float32),
            "shift": np.zeros(1, np.float32),
        }

    @staticmethod
    def _cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Texts as rows of cells, padded with zero bytes to whole chunks, and each text's first row."""
        sizes = [max(2, -(-len(t) // CELL)) for t in texts]
        data = b"".join(t.ljust(n * CELL, b"\0") for t, n in zip(texts, sizes, strict=True))
        return np.frombuffer(data, np.uint8).reshape(-1, CELL), np.cumsum([0, *sizes])

    def _pool(self, cells: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's answer for every chunk, and its strongest one in each text."""
        w, half = self.weights, CELL * WIDTH
        x = w["bytes"][cells].reshape(len(cells), half)
        answers = x @ w["filters"][:half]
        answers[:-1] += (x @ w["filters"][half:])[1:]
        answers[first[1:] - 1] = -np.inf        # would reach into the next text
        return answers, np.maximum.reduceat(answers, first[:-1], axis=0)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        w = self.weights
        strongest = np.maximum(self._pool(*self._cells(texts))[1] + w["bias"], 0)
        return 1 / (1 + np.exp(-(strongest @ w["out"] + w["shift"]).astype(np.float64)))

    def fit(self, texts: list[bytes], labels: np.ndarray, passes: int = PASSES, batch: int = 32) -> ByteNetwork:
        """Adam on the log loss; only the strongest chunk of each filter gets a gradient."""
        rng, w, half = np.random.default_rng(11), self.weights, CELL * WIDTH
        mean = {k: np.zeros_like(v) for k, v in w.items()}
        square = {k: np.zeros_like(v) for k, v in w.items()}
        weight = np.where(labels == 1, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                cells, first = self._cells([texts[i] for i in rows])
                answers, top = self._pool(cells, first)
                strongest = np.maximum(top + w["bias"], 0)
                p = 1 / (1 + np.exp(-(strongest @ w["out"] + w["shift"])))
                error = ((p - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
                back = error[:, None] * w["out"] * (strongest > 0)
                where = np.array([answers[a:b].argmax(axis=0) + a for a, b in zip(first, first[1:], strict=False)])
                chunk = np.concatenate([cells[where], cells[where + 1]], axis=2)    # text, filter, byte
                seen = w["bytes"][chunk].reshape(len(rows), FILTERS, 2 * half)
                to_bytes = np.zeros_like(w["bytes"])
                np.add.at(to_bytes, chunk, (back[:, :, None] * w["filters"].T).reshape(*chunk.shape, WIDTH))
                slopes = {"bytes": to_bytes, "filters": np.einsum("tf,tfk->kf", back, seen), "bias": back.sum(axis=0),
                          "out": error @ strongest, "shift": error.sum(keepdims=True)}
                step += 1
                for k, g in slopes.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    w[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, rows: Column, sample: int = SAMPLE) -> ByteNetwork:
    """Fit a network on a bounded sample of the texts that ``labels`` (doc_id, quality) marks.

    About ``sample`` texts of each label among ``rows`` are taken by a hash of
    the id, fewer if their size together would pass SAMPLE_BYTES.  Without any
    labelled text the network stays as it starts.
    """
    marked = labels.where(rows & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    if not counts:
        return ByteNetwork()
    share = F.create_map(*[F.lit(x) for q, n in counts.items() for x in (q, min(1.0, sample / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1 << 20)) / (1 << 20)
    chosen = marked.where(chance < share[F.col("quality")])
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")      # bounded by ``sample``
    size = found.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > SAMPLE_BYTES:
        found = found.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(SAMPLE_BYTES / size * (1 << 20)))
    picked = found.orderBy("doc_id").collect()
    if not picked:
        return ByteNetwork()
    return ByteNetwork().fit([(r["text"] or "").encode() for r in picked], np.array([r["quality"] for r in picked]))


def score_quality(docs: DataFrame, model: ByteNetwork, score: str = "quality_score") -> DataFrame:
    """Add the probability, 0 to 1, that a text is of good quality.

    The whole text counts; NULL is scored as the empty text.  A column already
    called ``score`` is replaced.
    """
    kept = docs.drop(score)
    schema = T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.predict(texts[a:b]))],
                                                 [*part.schema.names, score])

    return kept.mapInArrow(run, schema)
