"""Ranked search by words: pipelined term partitioning.

Words are dealt to a few owners by how common they are.  Items travel in
bundles from owner to owner, the one with the rarest words first, and carry
their documents' scores so far.  Each owner adds its words' contributions.
A document leaves a bundle once all words still to come couldn't lift it among
the item's best, so common words, which most documents have, only meet the
few documents that still count.

Documents are dealt into slices and items into bundles, so no task holds more
than one slice's postings and one bundle's scores.  All scores are whole
numbers.  Words are compared by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import ALNUM_WORDS, Words, as_bytes, chunks
from tickwise.session import materialize

TOP = 10
SLOTS = 1 << 18             # buckets of word hashes; bounds what is known about the items everywhere
OWNERS = (1 / 64, 1 / 8)    # shares of the documents that part the owners' words
SLICE_DOCS = 16_384
BUNDLE_ITEMS = 256
ID = "missing", "doc_id", "row"     # a document's place in the order of equal scores
FULL = 1_000_000            # no word adds more than its weight times this


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _flat(column) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of all list entries of a column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.list_parent_indices(column).to_numpy(), column.flatten().to_numpy(zero_copy_only=False)


def _postings(asked: np.ndarray | None):
    """Count the words of each text: all of them, and each that may be asked for."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for start, end in chunks(texts):
                words = Words(texts[start:end], ALNUM_WORDS)
                doc, term = words.text_of, words.hashes.view(np.int64)
                if asked is not None:
                    hit = asked[term & (SLOTS - 1)]
                    doc, term = doc[hit], term[hit]
                order = np.lexsort((term, doc))
                doc, term = doc[order], term[order]
                first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])])[:len(doc)])
                sizes = np.bincount(doc[first], minlength=end - start)
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.diff(words.first), pa.int64()), _lists(sizes, term[first]),
                     _lists(sizes, np.diff(np.append(first, len(doc))).astype(np.int64))], ["id", "n", "terms", "tf"])

    return read


def _read_words(texts: DataFrame, asked: np.ndarray | None = None) -> DataFrame:
    """(id, n, terms, tf) of the rows of ``texts`` (id, text)."""
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_postings(asked), f"id {kind}, n long, terms array<long>, tf array<long>")


def _dealt(owner_of: np.ndarray):
    """Split each document's words by owner."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, term = _flat(batch["terms"])
            tf = _flat(batch["tf"])[1]
            owner = owner_of[term & (SLOTS - 1)]
            for o in range(len(OWNERS) + 1):
                mine = owner == o
                sizes = np.bincount(doc[mine], minlength=len(batch))
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), o, np.int32)), batch["id"], batch["m"], _lists(sizes, term[mine]),
                     _lists(sizes, tf[mine])], ["owner", "id", "m", "terms", "tf"])
                yield rows.filter(pa.array(sizes > 0))

    return deal


def _best(scores: np.ndarray, top: int) -> int:
    """The ``top``-th highest score, or 1 if there are fewer."""
    return int(np.partition(scores, len(scores) - top)[-top]) if len(scores) >= top else 1


def _documents(items: pa.Table, postings: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The documents that items carry or postings name, in order, and the place of each mention."""
    new = postings["id"].combine_chunks()
    named = {c: np.concatenate([_flat(items[c])[1], new.field(c).to_numpy(zero_copy_only=False)]).astype(np.int64)
             for c in ID}
    _, first, place = np.unique(named["row"], return_index=True, return_inverse=True)
    order = np.lexsort([named[c][first] for c in reversed(ID)])
    at = np.empty(len(order), np.int64)
    at[order] = np.arange(len(order))
    return {c: named[c][first][order] for c in ID}, at[place]


def _add(owner: int, top: int):
    """Add an owner's words to the scores that a bundle's items carry."""
    def add(items: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(items):
            return items
        docs, place = _documents(items, postings)
        item, carried = _flat(items["scores"])
        scores = np.zeros((len(items), len(docs["row"])), np.int64)
        scores[item, place[:len(item)]] = carried

        row, term = _flat(postings["terms"])
        order = np.argsort(term, kind="stable")
        tf, m = _flat(postings["tf"])[1][order], postings["m"].to_numpy()[row[order]]
        term, doc, gain = term[order], place[len(item):][row[order]], 1_000_000_000 * tf // (1000 * tf + 8 * m)
        item, asked = _flat(items["terms"])
        weight, owners = _flat(items["weights"])[1], _flat(items["owners"])[1]
        mine = np.flatnonzero(owners == owner)
        starts, ends = np.searchsorted(term, asked[mine]), np.searchsorted(term, asked[mine], "right")
        for i, w, start, end in zip(item[mine], weight[mine], starts, ends, strict=True):
            scores[i, doc[start:end]] += w * gain[start:end]

        to_come = np.zeros(len(items), np.int64)
        np.add.at(to_come, item[owners > owner], weight[owners > owner] * FULL)
        kept = []
        for found, more in zip(scores, to_come, strict=True):
            some = np.flatnonzero(found)
            some = some[found[some] + more >= _best(found[some], top)]
            if owner == len(OWNERS):
                some = some[np.argsort(-found[some], kind="stable")[:top]]
            kept.append(some)
        sizes, chosen = np.array([len(k) for k in kept]), np.concatenate(kept)
        carry = {c: docs[c][chosen] for c in ID} | {"scores": scores[np.repeat(np.arange(len(items)), sizes), chosen]}
        for name, values in carry.items():
            items = items.set_column(items.column_names.index(name), name, _lists(sizes, values))
        return items

    return add


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Rank all of ``docs`` (doc_id, text) for the words of each of ``items`` (item_id, text).

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.
    Rare words weigh more, and so do repeated words and short documents (after
    BM25).  Returns item_id, rank, doc_id and score of the ``top`` documents with
    a score above 0.  Equal scores rank by doc_id, a NULL one last.

    A NULL or empty text has no words.  Rows that share an item_id are one item;
    documents that share a doc_id are ranked each by itself.  An item without a
    match, or an empty table, gives no rows.  Further columns are ignored.
    """
    wanted = materialize(_read_words(items.select(F.col("item_id").alias("id"), "text"))
                         .select(F.col("id").alias("item_id"), F.explode("terms").alias("term")).distinct())
    slot = F.col("term").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")
    asked = np.zeros(SLOTS, bool)
    asked[[r["slot"] for r in wanted.select(slot).distinct().collect()]] = True      # SLOTS numbers at most

    row_id = F.struct(F.col("doc_id").isNull().cast("long").alias("missing"),
                      F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
                      F.monotonically_increasing_id().alias("row"))
    words = materialize(_read_words(docs.select(row_id.alias("id"), "text"), asked).where("n > 0"))
    n_docs, n_words = words.agg(F.count(F.lit(1)), F.sum("n")).first()
    n_words = n_words or 1

    held = materialize(words.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    common = F.sum("df") / F.lit(max(n_docs, 1))
    owners = held.groupBy(slot).agg(sum((common >= share).cast("int") for share in OWNERS).alias("owner"))
    owner_of = np.zeros(SLOTS, np.int8)
    for r in owners.collect():          # SLOTS rows at most
        owner_of[r["slot"]] = r["owner"]
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weights = held.withColumn("slot", slot).join(owners, "slot").select("term", "owner", weight.cast("long").alias("weight"))

    slices = max(1, -(-n_docs // SLICE_DOCS))
    bundles = max(1, -(-items.select("item_id").distinct().count() // BUNDLE_ITEMS))
    none = F.array().cast("array<long>")
    state = (wanted.join(weights, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", "weight", F.col("owner").cast("long").alias("owner"))).alias("t"))
             .select("item_id", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
                     F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.owner").alias("owners"),
                     none.alias("missing"), none.alias("doc_id"), none.alias("row"), none.alias("scores")))
    m = F.call_function("div", F.lit(90).cast("decimal(2, 0)") * F.col("n").cast("decimal(18, 0)")
                        * F.lit(n_docs).cast("decimal(16, 0)"), F.lit(n_words).cast("decimal(19, 0)")) + 10
    postings = (words.select("id", m.cast("long").alias("m"), "terms", "tf")
                .mapInArrow(_dealt(owner_of), "owner int, id struct<missing: long, doc_id: long, row: long>, m long, "
                                              "terms array<long>, tf array<long>")
                .withColumn("slice", F.pmod(F.xxhash64("id.row"), F.lit(slices)))
                .withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long")))))
    for owner in range(len(OWNERS) + 1):
        mine = postings.where(F.col("owner") == owner)
        state = (state.groupBy("bundle", "slice").cogroup(mine.groupBy("bundle", "slice"))
                 .applyInArrow(_add(owner, top), state.schema))
    found = state.select("item_id", F.explode(F.arrays_zip("scores", "missing", "doc_id", "row")).alias("f")).select("item_id", "f.*")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("scores"), "missing", "doc_id", "row")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("item_id", "rank", F.when(F.col("missing") == 0, F.col("doc_id")).alias("doc_id"),
                    F.col("scores").alias("score")))
