"""Token ids as Arrow stream files of equal-length sequences.

Each file holds one range of document ids in ascending order.  Its record
batches have two fixed-size-list columns, ``ids`` and ``mask`` (true for a token,
false for padding at the file's end), stored uncompressed, so a memory-mapped file
gives any sequence without copying or parsing.  A companion ``.docs`` file
lists the documents with their place in the token stream.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.ranges import order_key, with_range
from tickwise.session import materialize, run_dir, storage

SEQUENCE = 2048             # tokens in a sequence
BATCH = 64                  # sequences in a record batch
TABLE_WORDS = 700_000       # words a worker remembers at most
_CLOSING = ".,;:!?*#$%&"
_LETTERS = [chr(c) for c in range(256) if chr(c).isalpha() and chr(c) not in "ªµº"]
_PLAIN = re.compile(f"[{''.join(_LETTERS)}]+").fullmatch


class WordTokenizer:
    """Encode texts, each distinct word once where the tokenizer allows it.

    With tokenizers that lower-case text, drop white space and mark word ends,
    a text's ids are those of its words in a row.  The table of known words
    starts anew when it is full, which changes no result.  Texts for any other
    tokenizer go to the library whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        setup = json.loads(self.tokenizer.to_str())
        steps = [[x["type"] for x in (setup[part] or {}).get(name, [])]
                 for part, name in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.by_word = steps == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] and bool(
            setup["model"]["end_of_word_suffix"]) and not setup["post_processor"]
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {ord(c): spell.pre_tokenize_str(c.lower())[0][0] for c in _LETTERS}
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        """Words of plain letters go straight to the merge model, others through all steps."""
        other, merge = [], self.tokenizer.model.tokenize
        for word in words:
            if _PLAIN(word):
                ids = [t.id for t in merge(word.translate(self.spelling))]
                self.known[word] = np.array(ids, self.dtype).tobytes()
            else:
                other.append(word)
        for word, code in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False), strict=True):
            self.known[word] = np.array(code.ids, self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [np.array(x.ids, self.dtype).tobytes()
                    for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        if len(self.known) > TABLE_WORDS:
            self.known = {"": b""}
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = {w: _parts(w) for w in set().union(*words) if w not in self.known}
        self._learn([p for p in {p for pair in new.values() for p in pair} if p not in self.known])
        self.known.update({w: self.known[a] + self.known[b] for w, (a, b) in new.items()})
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def _parts(word: str) -> tuple[str, str]:
    """Split closing punctuation from a word of plain letters, as the tokenizer does."""
    stem = word.rstrip(_CLOSING)
    return (stem.lower(), word[len(stem):]) if _PLAIN(stem) else (word, "")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class _Sequences:
    """Write a stream of token ids to one file as sequences."""

    def __init__(self, sink, dtype, length: int):
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out, self.dtype, self.length = pa.ipc.new_stream(sink, self.schema), dtype, length
        self.waiting: list[bytes] = []
        self.size = 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids) // self.dtype().itemsize
        if self.size >= self.length * BATCH:
            self._write(self.size // self.length * self.length)

    def _write(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        full = -(-count // self.length) * self.length
        padded = np.zeros(full, self.dtype)
        padded[:count] = ids[:count]
        for i in range(0, full, self.length * BATCH):
            part = padded[i:i + self.length * BATCH]
            mask = np.arange(i, i + len(part)) < count
            self.out.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (part, mask)],
                schema=self.schema))
        self.waiting, self.size = [ids[count:].tobytes()], self.size - count

    def close(self) -> None:
        if self.size:
            self._write(self.size)
        self.out.close()


def _location(spark: SparkSession, folder: str) -> str:
    """The folder where Spark itself would look for it, as an address that tasks can open."""
    system, path = storage(spark, folder)
    return _address(system.makeQualified(path).toString())


def _address(uri: str) -> str:
    """Spark's names of stores as the file library knows them."""
    scheme, _, path = uri.partition(":")
    return "/" + path.lstrip("/") if scheme == "file" else {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + path


def _write_ranges(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int,
                  length: int) -> Iterator[pa.RecordBatch]:
    """Write one range's files; they appear under their names only when whole,
    so a repeated or cancelled task leaves no broken file behind."""
    from pyspark import TaskContext

    coder = _tokenizer(tokenizer)
    end = np.array([end_id], coder.dtype).tobytes()
    store, root = fs.FileSystem.from_uri(folder)
    attempt = TaskContext.get().taskAttemptId()
    range_no, doc_ids, counts, sink, out = None, [], [], None, None
    for batch in batches:
        texts = batch.column("text").to_pylist()
        if range_no is None and batch.num_rows:
            range_no = batch.column("range_no")[0].as_py()
            name = f"{root}/tokens-{range_no:06d}"
            sink = store.open_output_stream(f"{name}.{attempt}.tmp")
            out = _Sequences(sink, coder.dtype, length)
        doc_ids += batch.column("doc_id").to_pylist()
        for i in range(0, len(texts), 500):
            for ids in coder.encode([t or "" for t in texts[i:i + 500]]):
                out.add(ids + end)
                counts.append(len(ids + end) // coder.dtype().itemsize)
    if range_no is None:
        return
    out.close()
    sink.close()
    ends = np.cumsum(counts)
    docs = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "start": ends - counts, "n_tokens": pa.array(counts, pa.int64())})
    with store.open_output_stream(f"{name}.docs.{attempt}.tmp") as f, pa.ipc.new_stream(f, docs.schema) as w:
        w.write_table(docs)
    store.move(f"{name}.docs.{attempt}.tmp", f"{name}.docs")
    store.move(f"{name}.{attempt}.tmp", f"{name}.arrow")
    yield pa.record_batch({"range_no": pa.array([range_no], pa.int32()), "path": [f"{folder}/tokens-{range_no:06d}"],
                           "n_docs": pa.array([len(counts)], pa.int64()), "n_tokens": pa.array([int(ends[-1])], pa.int64())})


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      length: int = SEQUENCE, files: int | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order.

    Returns one row per file: range_no, path, n_docs, n_tokens.  ``folder`` must
    be reachable by every executor; by default it is a new one under
    ``spark.checkpoint.dir``.  A NULL text counts as empty and still gets its
    end id; NULL ids come first; rows with the same id are ordered by text.
    An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = _location(spark, folder or run_dir(spark, "token-files"))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (with_range(docs.select("doc_id", "text"), files).repartitionById(files, F.col("range_no"))
            .sortWithinPartitions(order_key(), "text"))
    written = rows.mapInArrow(lambda it: _write_ranges(it, folder, tokenizer, end_id, length),
                              "range_no int, path string, n_docs long, n_tokens long")
    return materialize(written)


class TokenFile:
    """Random access to one written file; ``path`` is a manifest row's path."""

    def __init__(self, path: str):
        self.store, self.path = fs.FileSystem.from_uri(path)
        mapped = isinstance(self.store, fs.LocalFileSystem)
        self.source = (pa.memory_map if mapped else self.store.open_input_file)(f"{self.path}.arrow")
        self.batches = pa.ipc.open_stream(self.source)

    def documents(self) -> pa.Table:
        with self.store.open_input_file(f"{self.path}.docs") as f:
            return pa.ipc.open_stream(f).read_all()

    def sequences(self) -> pa.Table:
        """All sequences; on a local or mounted disk the table points into the mapped file."""
        return self.batches.read_all()

    def tokens(self) -> Iterator[np.ndarray]:
        """The unpadded token stream, one record batch at a time."""
        for batch in self.batches:
            ids, mask = (batch.column(c).flatten().to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask"))
            yield ids if mask[-1] else ids[mask]


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from zlib import crc32

    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["path"])
            docs = file.documents()
            counts, sums = docs.column("n_tokens").to_pylist(), []
            stream, left = file.tokens(), np.zeros(0, np.uint16)
            for n in counts:
                crc = 0
                while n:
                    if not len(left):
                        left = next(stream)
                    crc = crc32(left[:n].astype("<u4").tobytes(), crc)
                    n, left = n - len(left[:n]), left[n:]
                sums.append(crc)
            start = pa.array(docs.column("start").to_numpy() + row["before"], pa.int64())
            yield pa.record_batch([docs.column("doc_id").combine_chunks(), start, pa.array(counts, pa.int64()),
                                   pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_documents(files: DataFrame) -> DataFrame:
    """Read written files back: each document's place, length and checksum.

    ``start`` counts the tokens of all documents before it, over all files.
    """
    before = F.sum("n_tokens").over(Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        _read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
