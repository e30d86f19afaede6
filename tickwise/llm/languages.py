"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter per language would be asked once per language and n-gram.  Here
the filters lie bit-sliced in one array: a slot's bit ``i`` belongs to language
``i``, so combining the slots of an n-gram returns every language that has it.
Each 64 languages have an array of their own.
A text's language is the one with the most n-grams in its filter, after taking
off the share that the filter answers by accident.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.text import as_bytes, chunks, mix

UNDETERMINED = "und"
GRAMS = (3, 5)              # bytes in an n-gram
SLOT_BITS = 20              # slots in the filter, as a power of two
SAMPLE = 600                # labelled texts learned from, per language
COMMON = 0.4                # how common an n-gram is in a language next to where it is most common
_LETTER = re.compile(r"[^\W\d_]")
# digits and ASCII signs become spaces, letters lower case
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every n-gram without a leading run of spaces."""
    data = b"".join(b" " + t + b" " for t in texts).translate(_FOLD) + b" " * 8
    codes = np.frombuffer(data, np.uint8)
    size = len(codes) - 8
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
    packed = np.zeros(size, np.uint64)
    owners, hashes = [], []
    for i in range(max(GRAMS)):
        packed |= codes[i:size + i].astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in GRAMS:
            # not two spaces in front, and all in one text
            use = (codes[:size] != 32) | (codes[1:size + 1] != 32)
            use[size - i:] = False
            use[:size - i] &= text_of[:size - i] == text_of[i:]
            owners.append(text_of[use])
            hashes.append(packed[use] + np.uint64((i + 1) << 56))
    return np.concatenate(owners), mix(np.concatenate(hashes))


class LanguageFilter:
    """Filters of any number of languages, 64 to a slot array."""

    def __init__(self, languages: list[str], texts: dict[str, list[bytes]], slot_bits: int = SLOT_BITS):
        self.languages, self.slots = languages, np.zeros((-(-len(languages) // 64), 1 << slot_bits), np.uint64)
        self.shift = np.uint64(64 - slot_bits)
        counted = []
        for name in languages:
            grams, counts = np.unique(_grams(texts[name])[1], return_counts=True)
            counted.append((grams, counts / max(1, counts.sum())))
        every = np.unique(np.concatenate([g for g, _ in counted])) if counted else np.zeros(0, np.uint64)
        highest = np.zeros(len(every))
        for grams, share in counted:
            at = np.searchsorted(every, grams)
            highest[at] = np.maximum(highest[at], share)
        for i, (grams, share) in enumerate(counted):
            own = grams[share >= COMMON * highest[np.searchsorted(every, grams)]]
            for slot in self._places(own):
                np.bitwise_or.at(self.slots[i // 64], slot, np.uint64(1 << i % 64))
        bits = [np.count_nonzero(self.slots[i // 64] & np.uint64(1 << i % 64)) / (1 << slot_bits)
                for i in range(len(languages))]
        self.accident = np.array(bits) ** 2     # two slots set by other n-grams

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> self.shift, (hashes * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the winner's share of the evidence."""
        owners, hashes = _grams(texts)
        first, second = self._places(hashes)
        total = np.bincount(owners, minlength=len(texts))
        votes = np.zeros((len(texts), len(self.languages)))
        for i, accident in enumerate(self.accident):
            if i % 64 == 0:
                found = self.slots[i // 64][first] & self.slots[i // 64][second]
            has = np.bincount(owners[(found >> np.uint64(i % 64) & np.uint64(1)).astype(bool)], minlength=len(texts))
            votes[:, i] = np.clip((has - accident * total) / (1 - accident), 0, None)
        best = votes.argmax(axis=1)
        top = votes[np.arange(len(texts)), best]
        return [self.languages[i] for i in best], top / np.maximum(votes.sum(axis=1), 1e-9)


def has_letter() -> Column:
    """Whether ``text`` can have a language: it isn't NULL and holds a letter."""
    return F.coalesce(F.col("text").rlike(r"[\p{L}\p{Nl}\p{No}]"), F.lit(False))


def labelled_texts(docs: DataFrame, rows: Column, sample: int = SAMPLE) -> dict[str, list[bytes]]:
    """About ``sample`` texts of each language among ``rows``, chosen by a hash of the id.

    Only this bounded sample reaches the driver.
    """
    usable = docs.where(rows & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 20)) / (1 << 20)
    out: dict[str, list[bytes]] = {lang: [] for lang in counts}
    for row in usable.where(chance < share[F.col("lang")]).select("lang", "text").collect():
        out[row["lang"]].append(row["text"].encode())
    return {lang: texts for lang, texts in out.items() if texts}


def learn_languages(docs: DataFrame, rows: Column | None = None, sample: int = SAMPLE) -> LanguageFilter:
    """Filters learned from the labelled ``docs`` (doc_id, text, lang) that ``rows`` selects."""
    texts = labelled_texts(docs, F.lit(True) if rows is None else rows, sample)
    return LanguageFilter(sorted(texts), texts)


def identify_language(docs: DataFrame, model: LanguageFilter, label: str = "lang_pred",
                      score: str = "lang_score") -> DataFrame:
    """Add the language of each whole text and a score from 0 to 1.

    A NULL text, or one without a letter, gets ``und`` and score 0, and so does
    every text if the model knows no language.  Columns already called
    ``label`` or ``score`` are replaced.
    """
    kept = docs.drop(label, score)
    schema = T.StructType([*kept.schema.fields, T.StructField(label, T.StringType()),
                           T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts):
                part = batch.slice(a, b - a)
                names, scores = [UNDETERMINED] * (b - a), np.zeros(b - a)
                if shared.value.languages:
                    names, scores = shared.value.predict(texts[a:b])
                for i, text in enumerate(part.column("text").to_pylist()):
                    if not text or not _LETTER.search(text):
                        names[i], scores[i] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 [*part.schema.names, label, score])

    return kept.mapInArrow(run, schema)
