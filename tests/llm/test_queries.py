"""The corpus jobs' results against plain Python, over small tables.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from xxhash import xxh64_intdigest

from tickwise.llm import chats, queries

VOCABULARY = "the of and river Stone garden, tomorrow über niño .. 42 it's cloud tree house walks slowly".split()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(8)
    made = [" ".join(rng.choices(VOCABULARY, k=k)) for k in [3, 12, 45, 60, 90, 200] * 4]
    passage = " ".join(rng.choices(VOCABULARY, k=30))
    made += [f"{made[4]}\n{passage}", f"{passage} {made[5]}", passage, made[3], made[3] + " end", "one " * 70,
             None, "", " \t", "🙂 x", " a b"]
    return {i * 13 % 97: t for i, t in enumerate(made)}


@pytest.fixture(scope="module")
def items(texts) -> dict:
    long = [t for t in texts.values() if t and len(t) > 300]
    return {"b": " ".join(long[0].split()[5:30]), "a": " ".join(long[0].split()[9:25]).upper(), "c": "tree house",
            "d": None, "e": "nowhere to be found"}


@pytest.fixture(scope="module")
def root(spark, texts, items, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(frame) -> dict:
    return {r["doc_id"]: tuple(r)[1:] for r in frame.collect()}


def test_repeated_passages(spark, root, texts):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", texts[d] or "") for d in sorted(texts)}
    seen, want = set(), {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - 19):
            if (window := tuple(own[i:i + 20])) in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        want[doc_id] = (len(own), len(gone), sha(" ".join(w for i, w in enumerate(own) if i not in gone)))
    assert by_id(queries.repeated_passages(spark, root)) == want
    assert sum(gone > 0 for _, gone, _ in want.values()) > 3


def test_benchmark_passages(spark, root, texts, items):
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def starts(own, window):
        return [i for i in range(len(own) - len(window) + 1) if own[i:i + len(window)] == window]

    want = {}
    for doc_id, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, other in items.items():
            theirs = words(other)
            n = min(13, len(theirs))
            for j in range(len(theirs) - n + 1 if n else 0):
                for i in starts(own, theirs[j:j + n]):
                    hit |= set(range(i, i + n))
                    found.add(item)
        want[doc_id] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), 0 < len(own) <= 20 * len(hit))
    assert by_id(queries.benchmark_passages(spark, root)) == want
    assert max(n_items for _, _, n_items, _, _ in want.values()) > 1


def test_simhash_groups(spark, root, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert by_id(queries.simhash_groups(spark, root)) == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}


def test_edited_texts(spark, root, texts):
    order = sorted(texts, reverse=True)
    got = by_id(queries.fingerprint_robustness(spark, root).select("doc_id", "n_chars", "edited_sha256"))
    for doc_id, after in zip(order, [*order[1:], order[0]], strict=True):
        own, cut = texts[doc_id] or "", len(texts[doc_id] or "") // 3
        assert got[doc_id] == (len(own), sha(own[:len(own) - cut] + (texts[after] or "")[:cut]))


def test_piece_round_trip(spark, root, texts):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = {d: library.encode(t or "") for d, t in texts.items()}
    assert by_id(queries.piece_round_trip(spark, root)) == {
        d: (len(i), sha(",".join(map(str, i))), sha(library.decode(i))) for d, i in ids.items()}


def test_long_conversations_cross_blocks_and_parts(spark):
    """Snapshots end inside, at and after blocks of hashes; the longest fills several parts."""
    lengths = {1: 255, 2: 256, 3: 257, 4: 1000, 5: 1001, 6: 2300, 7: 700}
    turns = [(c, t, "user", f"turn {t}" if (c, t) != (7, 300) else "other") for c, n in lengths.items() for t in range(n)]
    got = chats.render_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {(r["conv_id"], r["part"]): r["n_turns"] for r in got} == {(6, 0): 1000, (6, 1): 1000, (6, 2): 300, (7, 0): 700}
    whole = "".join(r["chat"] for r in sorted(got, key=lambda r: r["part"]) if r["conv_id"] == 6)
    assert whole == "".join(f"<|user|>\nturn {t}<|end|>\n" for t in range(2300))
