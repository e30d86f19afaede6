"""Source comparison against plain Python on the same made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickwise.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, word string"       # word clashes with an internal name


def expected(rows, top: int) -> list[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = []
    for lang in {g[0] for g in counts}:
        kept = [w for w, n in docs[lang].items() if n >= 3]
        sources = [s for other, s in counts if other == lang]

        def shares(found, kept=kept):
            total = sum(found[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (found[w] + 1) // total for w in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p - of[o][w]) ** 2 // of[o][w] for w, p in of[s].items()), o.encode()) for o in sources if o != s]
            terms = [(-((p - whole[w]) ** 2 // whole[w]), w.encode()) for w, p in of[s].items()
                     if counts[lang, s][w] and p > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_values_and_ranks_equal_plain_python(spark, monkeypatch, small):
    if small:       # many blocks, buckets and bands
        for name, size in {"BUCKET_WORDS": 7, "BLOCK_SOURCES": 2, "BAND_WORDS": 3, "MERGED_BANDS": 2, "HELD_WORDS": 9,
                           "PIECE_BYTES": 20}.items():
            monkeypatch.setattr(divergence, name, size)
    rng = random.Random(3)
    vocabulary = [a + b for a in "River stone Über tree é walks".split() for b in ("", "a", "S", "ß", "川")]
    rows = [(" ".join(rng.choices(vocabulary[:rng.choice([5, 30])], k=rng.choice([1, 9, 60]))) + ", 42",
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", "Z", None, "c"])) for _ in range(90)]
    rows += [(None, "en", "silent"), ("", "xx", "a"), ("12 ..", "xx", "b"), (None, None, None)]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], SCHEMA)
    got = divergence.source_divergence(docs, top=5).collect()
    assert sorted(map(tuple, got)) == expected(rows, 5)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_what_fewer_than_k_dominate():
    rng = np.random.default_rng(4)
    for k, size in ((1, 40), (3, 700), (20, 1500)):
        n, common, order = rng.integers(1, 30, size), rng.integers(1, 30, size), rng.permutation(size)
        above = (n >= n[:, None]) & (common <= common[:, None]) & (order < order[:, None])
        assert set(divergence.skyband(n, common, order, k)) == set(np.flatnonzero(above.sum(axis=1) < k))
