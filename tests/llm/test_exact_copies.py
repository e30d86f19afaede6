"""Exact copies against grouping the same made-up texts in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tickwise.llm import exact_copies, queries

SCHEMA = "doc_id long, text string, kept string, row int"      # kept and row clash with names the operator uses


def expected(rows) -> list[tuple]:
    """(doc_id, keep_id, group_size) of each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(((i, min((x for x in ids if x is not None), default=None), len(ids))
                   for ids in groups.values() for i in ids), key=str)


@pytest.mark.parametrize(("block", "frequent"), [(4096, 256), (3, 5), (1, 1000)])
def test_groups_equal_plain_grouping(spark, monkeypatch, block, frequent):
    monkeypatch.setattr(exact_copies, "BLOCK_CHARS", block)
    monkeypatch.setattr(exact_copies, "FREQUENT_ROWS", frequent)
    rng = random.Random(block)
    texts = ["".join(rng.choices("ab \nü🙂", k=rng.choice([0, 1, 2, 3, 4, 7, 12]))) for _ in range(150)]
    texts += [None, "", " ", "\t\r\n", *["river " * 5] * 20, "river " * 5 + "a", "river " * 4]
    rows = [(None if i % 11 == 0 else i * 7 % 60, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = exact_copies.find_exact_copies(docs)
    assert found.columns == ["doc_id", "row", "keep_id", "group_size", "kept"]
    got = found.collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in got), key=str) == expected(rows)
    assert sum(r["kept"] for r in got) == len({re.sub(r"\s+", " ", t or "") for t in texts})


def test_texts_of_very_different_lengths_and_an_empty_table(spark):
    texts = ["word " * 30_000, "word " * 30_000 + "x", "word " * 30_000, "word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in exact_copies.find_exact_copies(docs).collect()) == [
        (0, 0, 2, True), (1, 1, 1, True), (2, 0, 2, False), (3, 3, 1, True)]
    assert exact_copies.find_exact_copies(docs.limit(0)).count() == 0


def test_query_hashes_the_single_spaced_text(spark, tmp_path):
    spark.createDataFrame([(1, "a \t b"), (2, "a b"), (3, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.exact_copy_groups(spark, str(tmp_path)).collect()}
    ab, empty = (hashlib.sha256(t).hexdigest() for t in (b"a b", b""))
    assert got == {1: (1, 2, True, ab), 2: (1, 2, False, ab), 3: (3, 1, True, empty)}
