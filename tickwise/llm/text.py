"""Vectorised word hashing that the text operators share.

A batch of texts is laid out as one byte array.  Words are found by comparing
neighbouring bytes, and a word's hash comes from running sums over the bytes,
so no Python code runs per word.  Sequences of words are hashed the same way
from the word hashes, which makes every rolling window cost the same as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

CHUNK_BYTES = 1 << 18       # text hashed at once; bounds a worker's memory
SPACES = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))

WHITESPACE_WORDS = bytes(32 if b in SPACES else b for b in range(256))
"""Translation for words that are runs of anything but ASCII white space."""

ALNUM_WORDS = bytes(b + 32 if b in _UPPER else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
"""Translation for lower-cased words of ASCII letters, digits and non-ASCII characters."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        one = np.ones(1, np.uint64)
        _powers = tuple(np.concatenate([one, np.multiply.accumulate(np.full(size, base))])
                        for base in (_ODD, _ODD_INVERSE))
    return _powers


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range, the same wherever the range lies."""
    power, inverse = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a list of texts.

    ``hashes``: one per word; ``starts``, ``ends``: byte ranges in ``data``;
    ``first``: index of each text's first word, with the total at the end.
    """

    def __init__(self, texts: list[bytes], translation: bytes):
        self.data = b" ".join(texts) + b" "
        codes = np.frombuffer(self.data.translate(translation), np.uint8)
        inside = np.zeros(len(codes) + 1, np.int8)
        inside[1:] = codes != 32
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = _range_hashes(_BYTE_VALUES[codes], self.starts, self.ends)
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
        self.first = np.searchsorted(self.starts, offsets)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.hashes)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words in each range."""
        return _range_hashes(self.hashes, starts, ends)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(start word, hash) of every run of ``n`` words inside one text."""
        at = np.arange(max(0, len(self) - n + 1))
        at = at[self.text_of[at] == self.text_of[at + n - 1]]
        return at, self.range_hashes(at, at + n)


def cover(starts: np.ndarray, n, size: int) -> np.ndarray:
    """Mask over ``size`` words of those in ``[start, start + n)`` for any start."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + n, -1)
    return np.cumsum(steps[:-1]) > 0


def as_bytes(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; NULL becomes empty."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def chunks(texts: list, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes (one text at least)."""
    start = total = 0
    for i, t in enumerate(texts):
        if total and total + len(t) > size:
            yield start, i
            start, total = i, 0
        total += len(t) + 1
    if start < len(texts):
        yield start, len(texts)
