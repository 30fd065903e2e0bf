"""Token files: ids of many documents end to end, with compact boundaries.

A folder of token files holds, in ascending order of document id, files of two
kinds that belong together by name:

- ``<name>.ids``: the ids of the file's documents one after the other, as
  little-endian unsigned 16-bit integers (32-bit for vocabularies over 65,536).
- ``<name>.idx``: two Elias-Fano sequences, the end of every document in the
  ids and the document ids. Each takes about 2 + log2(range / documents) bits
  a document; a select structure finds any entry without decoding the others.

The Parquet table ``files`` beside them lists the files of finished tasks in
order. A file left by a lost or repeated task is not listed and never read.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stagecraft.llm.columns import col
from stagecraft.llm.words import in_chunks

FILE_TOKENS = 1 << 28
CACHED_WORDS = 700_000
CHUNK_BYTES = 1 << 23  # of text encoded at a time
FILES_SCHEMA = "part int, seq int, name string, n_docs long, n_tokens long, id_bytes int"
_MARK = "\0"
_LETTERS = frozenset(string.ascii_letters)


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    STEP = 256

    def __init__(self, n: int, base: int, low_bits: int, low: np.ndarray, high: np.ndarray,
                 samples: np.ndarray):
        self.n, self.base, self.low_bits = n, base, low_bits
        self.low, self.high, self.samples = low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        base = int(values[0]) if n else 0
        rest = (values - base).astype(np.uint64)
        span = int(rest[-1]) + 1 if n else 1
        bits = max(0, (span // max(n, 1)).bit_length() - 1)
        low = (rest[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        at = (rest >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, bool)
        high[at] = True
        return cls(n, base, bits, np.packbits(low.astype(bool).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), at[::cls.STEP].astype("<u4"))

    def _join(self, first: int, highs: np.ndarray) -> np.ndarray:
        """Values from entry ``first`` on, given their high parts."""
        n, b = len(highs), self.low_bits
        from_bit = first * b
        part = self.low[from_bit // 8:(from_bit + n * b + 7) // 8]
        bits = np.unpackbits(part, bitorder="little")[from_bit % 8:][:n * b].reshape(n, b)
        low = (bits.astype(np.int64) << np.arange(b)).sum(axis=1) if b else 0
        return (highs << b) + low + self.base

    def select(self, i: int) -> int:
        """Entry ``i``, read from at most ``STEP`` entries of the high bits."""
        k = i // self.STEP
        start = int(self.samples[k])
        stop = int(self.samples[k + 1]) if k + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8:(stop + 7) // 8], bitorder="little")[start % 8:]
        at = start + np.flatnonzero(bits)[i % self.STEP]
        return int(self._join(i, np.array([at - i]))[0])

    def values(self) -> np.ndarray:
        """All entries."""
        at = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        return self._join(0, at - np.arange(self.n))

    def to_bytes(self) -> bytes:
        return struct.pack("<qqqqq", self.n, self.base, self.low_bits, len(self.low),
                           len(self.high)) + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The sequence at the start of ``data``, and what follows it."""
        n, base, bits, n_low, n_high = struct.unpack_from("<qqqqq", data)
        raw = np.frombuffer(data, np.uint8, offset=40)
        n_samples = -(-n // cls.STEP)
        end = n_low + n_high + 4 * n_samples
        samples = np.frombuffer(data, "<u4", n_samples, 40 + n_low + n_high)
        return cls(n, base, bits, raw[:n_low], raw[n_low:n_low + n_high], samples), data[40 + end:]


class WordEncoder:
    """Ids of texts for a tokenizer that joins neither words across white space nor letters with the signs after them.

    Each distinct word is encoded once by the library and kept. Arrow cuts the
    texts into words and puts the ids together, so that Python handles only the
    distinct words of many texts; the ids equal those of every text encoded whole.
    """

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(tokenizer.decode())
        self.dtype = "<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        added = "".join(t.content for t in self.library.get_added_tokens_decoder().values())
        self.signs = "".join(set(string.punctuation).difference(added))
        self.mark = self._ids([_MARK])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _unknown(self, words: Iterable[str]) -> list[str]:
        """The words not encoded yet."""
        new = [w for w in words if w not in self.known]
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        return [w for w in new if w not in self.known]

    def _cut(self, word: str) -> tuple[str, str]:
        """A word and the signs after its last letter, which the tokenizer never joins."""
        stem = word.rstrip(self.signs)
        return (stem, word[len(stem):]) if stem[-1:] in _LETTERS else (word, "")

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word. Many words are one text for the library, with a mark between them."""
        for at in range(0, len(words), 1000):
            some = words[at:at + 1000]
            ids = self._ids([f" {_MARK} ".join(some)])[0]
            marks = np.flatnonzero(ids == self.mark) if len(self.mark) == 1 else []
            if len(marks) == len(some) - 1:
                size, raw = ids.itemsize, ids.tobytes()
                ends = [*(marks * size).tolist(), len(raw)]
                yield from map(raw.__getitem__, map(slice, [0, *(e + size for e in ends)], ends))
            else:  # a word holds the mark
                yield from (x.tobytes() for x in self._ids(some))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each text followed by ``end_id``, and the number of each text's."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known  # words still in use come back from older
        new = self._unknown(distinct)
        cut = [self._cut(w) for w in new]
        parts = self._unknown(set(chain.from_iterable(cut)))
        self.known.update(zip(parts, self._encode(parts)))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in zip(new, cut) if b)
        coded = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(words.indices)
        _, offsets, data = coded.buffers()
        ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()] // np.dtype(self.dtype).itemsize
        ids = np.frombuffer(data or b"", self.dtype)
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


@lru_cache(maxsize=2)
def encoder(tokenizer: bytes) -> WordEncoder:
    return WordEncoder(tokenizer)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> bytes:
    """The content of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


class _File:
    """A pair of files being written."""

    def __init__(self, folder: str, part: int, seq: int, id_bytes: int):
        self.store, root = _store(folder)
        self.row = [part, seq, f"{part:06d}-{seq:03d}-{uuid.uuid4().hex[:12]}"]
        self.id_bytes = id_bytes
        self.path = f"{root}/{self.row[2]}"
        self.ids = self.store.open_output_stream(self.path + ".ids")
        self.docs, self.lengths, self.total = [], [], 0

    def add(self, docs: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.ids.write(ids)
        self.docs.append(docs)
        self.lengths.append(lengths)
        self.total += len(ids)

    def close(self) -> pa.RecordBatch:
        self.ids.close()
        docs, lengths = np.concatenate(self.docs), np.concatenate(self.lengths)
        with self.store.open_output_stream(self.path + ".idx") as out:
            out.write(EliasFano.of(np.cumsum(lengths)).to_bytes() + EliasFano.of(docs).to_bytes())
        return pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip(
                [*self.row, len(docs), self.total, self.id_bytes],
                [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32()])],
            ["part", "seq", "name", "n_docs", "n_tokens", "id_bytes"])


def write_token_files(docs: DataFrame, tokenizer: bytes, end_id: int, folder: str,
                      id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and write all ids below ``folder`` in order of document id.

    ``folder`` is a new folder that all executors reach. Each document ends
    with ``end_id``; a null or empty text has only that id. Rows with equal ids
    are written one after the other, ordered by text; rows without an id come
    first, with id -2**62. Returns the table of written files.
    """
    store, root = _store(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        part, seq, out = TaskContext.get().partitionId(), 0, None
        for b in batches:
            for at, texts in in_chunks(b["text"], CHUNK_BYTES):
                out = out or _File(folder, part, seq, np.dtype(words.dtype).itemsize)
                out.add(b["id"].slice(at, len(texts)).to_numpy(zero_copy_only=False), *words.encode(texts, end_id))
                if out.total >= FILE_TOKENS:
                    yield out.close()
                    out, seq = None, seq + 1
        if out:
            yield out.close()

    rows = docs.select(F.coalesce(col(id).cast("long"), F.lit(-(1 << 62))).alias("id"),
                       F.coalesce(col(text), F.lit("")).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/files"))
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files, from the files alone.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit).
    """
    files = spark.read.parquet(f"{folder}/files").orderBy("part", "seq").collect()  # one row a file
    starts = np.concatenate([[0], np.cumsum([f["n_tokens"] for f in files])]).tolist()
    listed = spark.createDataFrame([(f["name"], s, f["id_bytes"]) for f, s in zip(files, starts)],
                                   "name string, start long, id_bytes int")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for f in (row for b in batches for row in b.to_pylist()):
            with store.open_input_stream(f"{root}/{f['name']}.idx") as x:
                ends, rest = EliasFano.from_bytes(x.read())
            ends, docs = ends.values(), EliasFano.from_bytes(rest)[0].values()
            starts = np.concatenate([[0], ends[:-1]])
            with store.open_input_file(f"{root}/{f['name']}.ids") as ids:
                for at in range(0, len(ends), 256):
                    lo, hi = starts[at:at + 256], ends[at:at + 256]
                    raw = ids.read_at(int(hi[-1] - lo[0]) * f["id_bytes"], int(lo[0]) * f["id_bytes"])
                    wide = np.frombuffer(raw, f"<u{f['id_bytes']}").astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[at:at + 256]), pa.array(lo + f["start"]), pa.array(hi - lo),
                         pa.array([wide[a:b].tobytes() for a, b in zip(lo - lo[0], hi - lo[0])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "token_ids"])

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
