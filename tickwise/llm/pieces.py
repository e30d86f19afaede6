"""SentencePiece encoding and decoding with a table of distinct chunks.

When no piece of a model has a white-space marker after another character, a
text's segmentation is that of its marked words in a row.  Each distinct marked
word is then segmented once per worker, and texts are put together by looking
words up at their positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_CHUNKS = 700_000      # distinct chunks a worker remembers at most
ROWS = 200                  # texts handled at once
_MARK = "▁"            # how pieces write a space


class PieceTable:
    """Encode texts from the pieces of their distinct marked words."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        inner = any(_MARK in p.lstrip(_MARK) for p in pieces)
        # the table also needs spaces kept as they are and a marker put before the text
        plain = self.library.encode("a  b ", out_type=str) == self.library.encode("a", out_type=str) + \
            self.library.encode(" b", out_type=str) + self.library.encode("", out_type=str) + [_MARK]
        self.by_chunk = not inner and plain
        self.dtype = np.uint16 if len(pieces) <= 1 << 16 else np.uint32
        self.known: dict[str, bytes] = {}
        self.marker = np.array([self.library.piece_to_id(_MARK)], self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_chunk:
            return [np.array(x, self.dtype) for x in self.library.encode(texts, num_threads=1)]
        if not self.known or len(self.known) > TABLE_CHUNKS:
            self.known = {_MARK: self.marker}
        # a run of spaces belongs to the word after it; its first marker is the one the library adds
        split = [_chunks(t) for t in texts]
        new = [c for c in set().union(*split) if c not in self.known]
        for chunk, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
            self.known[chunk] = np.array(ids, self.dtype).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, s)), self.dtype) for s in split]


def _chunks(text: str) -> list[str]:
    """Cut before every marked word, leaving out one marker each."""
    if _MARK in text:
        text = text.replace(_MARK, " ")
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ")
    parts = [p[1:] for p in re.findall(" +[^ ]*", " " + text)]
    if len(parts) > 1 and not parts[-1]:
        parts[-1] = _MARK       # a space that ends the text has no word to mark
    return parts


@lru_cache(maxsize=2)
def _table(path: str) -> PieceTable:
    with open(path, "rb") as f:
        return PieceTable(f.read())


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the array column ``ids`` with each text's piece ids.

    They equal the library's for the model at the path ``model``, which every
    executor must have, without begin or end ids.  NULL counts as empty and
    gives an empty array.  A column already called ``ids`` is replaced.
    """
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                found = table.encode([t or "" for t in part.column(text).to_pylist()])
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                values = pa.array(np.concatenate(found).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(ends), values)],
                                                 [*part.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode_pieces(docs: DataFrame, model: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Replace the array column ``ids`` by the string column ``text`` the library decodes it to.

    A NULL array decodes to the empty text.
    """
    kept = docs.drop(text)
    names = [c for c in kept.columns if c != ids]
    schema = T.StructType([*(kept.schema[c] for c in names), T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _table(model).library
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                lists = part.column(ids)
                flat = lists.flatten().to_numpy().tolist()      # far faster than converting list by list
                ends = np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())]).tolist()
                texts = [library.decode(flat[a:b]) if b > a else "" for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(texts, pa.string())],
                                                 [*names, text])

    return kept.mapInArrow(run, schema)


def ids_text(ids: str = "piece_ids"):
    """Ids in decimal, joined by commas."""
    return F.concat_ws(",", F.col(ids).cast("array<string>"))
