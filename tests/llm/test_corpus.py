"""The corpus operators against brute force, round trips and made-up odd rows.

All texts, labels, pages and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import (
    chats,
    contamination,
    languages,
    main_text,
    pieces,
    quality,
    repeats,
    simhash,
    spotsigs,
    token_files,
)

VOCABULARY = "the of and river Stone garden, tomorrow über niño .. 42 it's cloud tree house walks slowly".split()
SCHEMA = "doc_id long, text string, lang string, range_no int"      # range_no clashes with an internal name
ODD_TEXTS = [None, "", " \t\n", "one", "...", "  two  words ", "a b ▁c <|endoftext|> 🙂"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.choice([5, 40, 90]))) for _ in range(25)]
    texts += [texts[3], texts[4][:200] + " " + texts[5], texts[6] + " end", "word " * 3000, *ODD_TEXTS]
    return [(i * 7 % 101, t, "en", i) for i, t in enumerate(texts)] + [(None, texts[3], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def key(doc_id):
    return -1 if doc_id is None else doc_id


def test_token_files_hold_all_ids_in_order(docs, none, rows):
    from tokenizers import Tokenizer
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, 2, length=64, files=3)
    got = {key(r["doc_id"]): tuple(r)[1:] for r in token_files.read_token_documents(files).collect()}
    start = 0
    for doc_id, text in sorted(((key(r[0]), r[1]) for r in rows), key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    table = token_files.TokenFile(files.first()["path"]).sequences()
    assert len(table["ids"][0]) == 64 and all(table["mask"][0].as_py())
    assert token_files.read_token_documents(token_files.write_token_files(none, path, 2)).count() == 0


def test_pieces_equal_the_library_and_decode(docs, none, rows):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_pieces(docs, path)
    for r in encoded.collect():
        assert r["piece_ids"] == library.encode(r["text"] or "")
    for r in pieces.decode_pieces(encoded, path).collect():
        assert r["decoded"] == library.decode(library.encode(r["text"] or ""))
    assert pieces.decode_pieces(pieces.encode_pieces(none, path), path).count() == 0


@pytest.mark.parametrize(("range_rows", "fan_out"), [(5, 4096), (2, 2)])      # the second refines its slices twice
def test_repeats_are_cut_after_their_first_occurrence(docs, none, rows, range_rows, fan_out):
    window, first, words = 6, {}, {}
    ordered = sorted(((-1 if r[0] is None else r[0]), r[1]) for r in rows if r[1] is not None)
    for doc_id, text in ordered:
        words[doc_id] = text.encode().split()
        for i in range(len(words[doc_id]) - window + 1):
            first.setdefault(tuple(words[doc_id][i:i + window]), (doc_id, i))
    got = repeats.remove_repeats(docs, window, range_rows, fan_out).collect()
    assert len(got) == len(rows)
    for r in got:
        own = words.get(key(r["doc_id"]), [])
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i:i + window])] < (key(r["doc_id"]), i)
                for j in range(i, i + window)}
        assert (r["n_words"], r["n_removed"]) == (len(own), len(gone))
        assert (r["text"] or "").encode().split() == [w for j, w in enumerate(own) if j not in gone]
    assert repeats.remove_repeats(none).count() == 0


def test_ranges_send_no_more_parcels_in_a_larger_corpus():
    for ranges in (1, 5, 800, 10_000, 700_000, 10 ** 9):
        slices, steps, split = repeats._route(ranges, 4096)
        assert max(slices, split) <= 4096 and slices * split ** steps >= ranges // 3


def test_simhash_groups_are_the_linked_components(spark, none):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = base + [b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (1, 4, 4, 5)]
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = simhash.components(simhash.links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"))).collect()
    root = {r["node"]: r["root"] for r in found}
    group = {s: s for s in signed}
    for _ in signed:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 4:
                    group[signed[i]] = group[signed[j]] = min(group[signed[i]], group[signed[j]])
        if all(group[group[s]] == group[s] for s in signed):
            break
    assert {s: root.get(s, s) for s in signed} == group
    assert simhash.near_duplicates(none).count() == 0


def test_simhash_links_at_an_odd_distance(spark):
    frame = spark.createDataFrame([(p,) for p in (0, 2, 3, 32)], "fingerprint long")
    found = simhash.components(simhash.links(frame, 1)).collect()
    assert {r["node"]: r["root"] for r in found} == {0: 0, 2: 0, 3: 0, 32: 0}


def test_simhash_of_odd_rows(spark, docs, rows):
    got = {key(r["doc_id"]): r for r in simhash.near_duplicates(docs).collect()}
    wordless = [r[0] for r in rows if not (r[1] or "").encode().split()]
    assert {got[d]["fingerprint"] for d in wordless} == {"0" * 16}
    assert {got[d]["component_id"] for d in wordless} == {min(wordless)}
    assert got[-1]["component_id"] == got[21]["component_id"]      # the copy without an id joins its group


def test_benchmark_windows_are_found_exactly(spark, docs, none, rows):
    items = [(1, rows[2][1]), (2, "river stone"), (3, None), (None, rows[7][1]), (1, "42"), (4, "absent words here")]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        folded = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text or "")
        return "".join(c.lower() if ord(c) < 128 else c for c in folded).split(" ")

    windows = {}
    for item, text in items:
        own = [w for w in words(text) if w]
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i:i + n]), set()).add(item)
    for r in contamination.mark_passages(docs, bench).withColumn("n_hit", contamination.hit_words()).collect():
        own = [w for w in words(r["text"]) if w]
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if owners := windows.get(tuple(own[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners - {None}
        assert (r["bench_words"], r["n_hit"], r["bench_items"]) == (len(own), len(hit), sorted(map(str, found)))
    assert contamination.mark_passages(none, bench).count() == 0
    assert contamination.mark_passages(docs, bench.limit(0)).where("size(bench_spans) > 0").count() == 0


def test_languages_are_told_apart(spark, none):
    words = {"aa": "kato mira tolu nesa", "bb": "schrum pflang zwerk grost"}
    rng = random.Random(1)
    made = [(i, " ".join(rng.choices(words[x].split(), k=9)), x, i) for i in range(60) for x in words]
    docs = spark.createDataFrame(made, SCHEMA)
    model = languages.learn_languages(docs, F.col("doc_id") < 30)
    assert languages.identify_language(docs, model).where("lang_pred <> lang").count() == 0
    odd = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate([None, "", "12 ..", "mira"])], SCHEMA)
    assert [r["lang_pred"] for r in languages.identify_language(odd, model).orderBy("doc_id").collect()] == [
        "und", "und", "und", "aa"]
    untaught = languages.learn_languages(none)
    assert {r["lang_pred"] for r in languages.identify_language(odd, untaught).collect()} == {"und"}


def test_more_languages_than_bits_in_a_slot(spark):
    rng = random.Random(4)
    made = []
    for x in range(130):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(5)]
        made += [(10 * x + i, " ".join(rng.choices(words, k=9)), f"x{x}", 0) for i in range(10)]
    docs = spark.createDataFrame(made, SCHEMA)
    found = languages.identify_language(docs, languages.learn_languages(docs))
    assert found.where("lang_pred = lang").count() == len(made)


def test_quality_is_learned_from_labels(spark, docs):
    rng = random.Random(2)
    made = [(i, " ".join(w + "***" * (i % 2) for w in rng.choices(VOCABULARY, k=30)), None, 0) for i in range(300)]
    texts = spark.createDataFrame(made, SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    model = quality.learn_quality(texts, labels, F.lit(True))
    scored = quality.score_quality(texts.where("doc_id >= 200"), model)
    assert scored.where((F.col("quality_score") >= 0.5) == (F.col("doc_id") % 2 == 0)).count() > 95
    assert quality.score_quality(docs, model).where("quality_score between 0 and 1").count() == docs.count()


def test_fingerprints_survive_an_edit(docs, none, rows):
    got = {key(r["doc_id"]): r for r in spotsigs.edit_robustness(docs, 4).collect()}
    assert len(got) == len(rows)
    assert got[-1]["fingerprint"] == got[21]["fingerprint"]        # equal texts
    long = [r for r in got.values() if 200 < r["n_chars"] < 5000]
    assert np.mean([r["near_edited"] for r in long]) > np.mean([r["near_next"] for r in long]) + 0.2
    assert spotsigs.edit_robustness(none).count() == 0


def test_fingerprint_pairs_equal_brute_force(docs):
    marks = {}
    for r in spotsigs.fingerprint_documents(docs.where("doc_id is not null")).orderBy("doc_id").collect():
        marks.setdefault(tuple(r["signatures"]), r["doc_id"])
    want = {(min(i, j), max(i, j)) for a, i in marks.items() for b, j in marks.items()
            if spotsigs.likeness(np.array(a), np.array(b)) >= 0.5}
    found = spotsigs.near_duplicates(docs.where("doc_id is not null"), 0.5).collect()
    assert {(min(r["a"], r["b"]), max(r["a"], r["b"])) for r in found} == want and len(want) > len(marks)


def test_pages_lose_their_furniture(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; line</h1><p>First  part<br>goes on"
            "<p>Second <b>part</b> of a longer text that says something</article>"
            "<div class=comments><p>Nice!</p></div><footer>&copy; me</footer></body></html>")
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate([page] * 5 + [None, "", "<p", "plain"])],
                                  "page_id long, url string, html string")
    texts = [r["text"] for r in main_text.extract_main_text(pages, main_text.learn_pages(pages)).orderBy("page_id").collect()]
    assert texts[0] == "Head & line\nFirst part goes on\nSecond part of a longer text that says something"
    assert texts[5:7] == ["", ""]
    assert main_text.extract_main_text(pages.limit(0), main_text.learn_pages(pages.limit(0))).count() == 0


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", "div class='content-sidebar-wrap'"])
def test_wrappers_named_like_furniture_keep_their_article(spark, wrapper, tag):
    html = [f"<body><{wrapper}><nav><a href=/>Home</a> <a href=/n>News</a></nav><{tag}><h1>Line {i}</h1><p>Text {i} of a longer"
            f" story that says something</p><p>And goes on for a while</p></{tag}><div class=sidebar><article class=comment>"
            f"<p>Nice!</p></article></div></{wrapper.split()[0]}><footer>About us</footer>" for i in range(12)]
    pages = spark.createDataFrame(enumerate(html), "page_id long, html string")
    for r in main_text.extract_main_text(pages, main_text.learn_pages(pages)).collect():
        i = r["page_id"]
        assert r["text"] == f"Line {i}\nText {i} of a longer story that says something\nAnd goes on for a while"


def test_markup_slips_lose_no_text():
    def text(html):
        nodes = main_text.parse(html)
        return main_text.page_text(nodes, {id(n) for n in nodes}).split("\n")

    for slip in ("<svg class='i' />", "<svg/>", "<button>", "<select name=s>", "<object data=x>", "<noscript>", "<a href=\"x\"\">",
                 "<a title='it's'>", "<a href=x'>", "<script>t = '<a b=\"'</script>", "<a title='1 > 0' href=\"a>b\">"):
        page = f"<body><p>{slip}</p><p>First</p>{slip}<p>Second</p><button>No</button><svg><text>no</text></svg><p>Third</p>"
        assert text(page) == ["First", "Second", "Third"], slip
    assert text("<head><title>T</title><p>No body tag") == ["No body tag"]
    assert text("<p>One</p><style>p {}") == ["One"]


def test_snapshots_collapse_into_the_longest_conversation(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    turns = [(c, t, *talk[t]) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for t in range(n)]
    turns += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "lost"), (6, None, "user", "no turn")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["chat"]) for r in chats.render_conversations(frame).collect()}
    assert sorted(got) == [3, 5, 6]
    assert got[3] == (4, "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n<|unknown|>\nbye<|end|>\n")
    assert got[5][0] == 1
    assert chats.render_conversations(frame.limit(0)).count() == 0


def test_token_files_go_where_spark_keeps_its_own(spark, docs, tmp_path):
    assert token_files._address("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert token_files._address("hdfs://host:8020/a") == "hdfs://host:8020/a"
    folder = tmp_path / "two words"
    folder.mkdir()
    assert token_files._location(spark, f"file:{folder}") == token_files._location(spark, str(folder)) == str(folder)
    files = token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), 2, folder=str(folder), files=1)
    assert files.first()["path"].startswith(f"{folder}/") and token_files.read_token_documents(files).count() == docs.count()
