"""Ranked search against scoring every made-up document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tickwise.llm import lexical_search


def words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top: int) -> list[tuple]:
    counted = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for item_id in {i for i, _ in items}:
        terms = {w for i, t in items if i == item_id for w in words(t) if df[w]}
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in terms}
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms if c[w])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[:2], x[2] or 0))[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_ranks_and_scores_equal_plain_python(spark, monkeypatch, small):
    if small:       # several slices and bundles, and word hashes that share slots
        for name, size in {"SLICE_DOCS": 30, "BUNDLE_ITEMS": 3, "SLOTS": 16}.items():
            monkeypatch.setattr(lexical_search, name, size)
    rng = random.Random(6)
    vocabulary = [a + b for a in "River stone Über tree é 42 walks".split() for b in ("", "a", "S", "ß", "川", "7")]
    chances = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, chances, k=rng.choice([1, 8, 50]))) for _ in range(200)]
    texts += [None, "", "... --", *[texts[0]] * 15, "river " * 5000]
    docs = [(i * 37 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[1]), (5000, texts[2]), (5000, texts[3])]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 12])))) for i in range(12)]
    items += [(20, None), (21, "unheard of"), (22, texts[0]), (22, texts[0]), (23, "river")]
    found = lexical_search.search(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int"),
                                  spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, terms int"), 5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items, 5)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "river")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).collect()] == [(1, 1, 1)]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
