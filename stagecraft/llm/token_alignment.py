"""Aligns the tokens of two tokenizers and counts how often their ids meet.

Both tokenizers cut the same bytes, so two tokens are linked where their byte
ranges overlap. How often two ids are linked in the whole corpus tells which
ids stand for the same text, and needs a count for every pair of ids:

1. All texts are encoded once with both tokenizers, mostly by their distinct
   words; the ids are stored.
2. The distinct linked pairs are numbered by minimal perfect hashes, one for
   each part of the pairs, so that a part always fits into a task's memory.
3. Every task counts its links in dense vectors indexed by these numbers. The
   vectors are added up along a tree of tasks.
4. A second pass aligns the stored ids again and looks up the pairs' counts.
   Each part keeps its keys, which prove that a number belongs to its pair.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from stagecraft.llm.bpe import encode_text
from stagecraft.llm.columns import col, others, stored
from stagecraft.llm.perfect_hash import PerfectHash
from stagecraft.llm.token_counts import _processor
from stagecraft.llm.words import in_chunks, mix
from stagecraft.operators.blocks import whole_groups
from stagecraft.session import run_dir

PART_PAIRS = 1 << 21
BLOCK = 1 << 15
HELD_LINKS = 1 << 22
CHILDREN = 32
CHUNK_BYTES = 1 << 21  # of text encoded at a time
JOINED_WORDS = 1000
RESULTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


@lru_cache(maxsize=2)
def rank_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of every id of a rank file."""
    table = {int(b): base64.b64decode(a) for a, b in map(bytes.split, ranks.splitlines())}
    return [table.get(i, b"") for i in range(max(table) + 1)]


@lru_cache(maxsize=2)
def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes that every id of a sentencepiece model stands for."""
    library = _processor(model)
    return [bytes([int(p[1:-1], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(library.id_to_piece, range(library.get_piece_size())))]


class Aligned(NamedTuple):
    """Links between the tokens of consecutive texts."""

    a: np.ndarray  # the linked tokens' numbers
    b: np.ndarray
    common: np.ndarray  # whether both tokens end at the end of their overlap
    first: np.ndarray  # each text's first link, and the number of links


def align(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> Aligned:
    """Links of tokens given their lengths in bytes; ``texts`` has the texts' lengths."""
    size = int(texts.sum())
    ends = np.zeros((2, size + 1), bool)
    ends[0, np.cumsum(a)] = ends[1, np.cumsum(b)] = True
    ends[:, 0] = False
    at = np.flatnonzero(ends[0] | ends[1])
    here = ends[:, at]
    done = np.cumsum(here, axis=1) - here  # tokens that ended before
    first = np.searchsorted(at, np.concatenate([[0], np.cumsum(texts)]), side="right")
    return Aligned(done[0], done[1], here[0] & here[1], first)


def written_groups(a: np.ndarray, b: np.ndarray, links: Aligned) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for every text: the ids between common ends."""
    last_a, last_b = links.a[links.common], links.b[links.common]  # last tokens of each group
    group_a = np.searchsorted(last_a, np.arange(len(a)))
    group_b = np.searchsorted(last_b, np.arange(len(b)))
    ids = np.empty(len(a) + len(b), np.int64)
    marks = np.full(len(ids), ord(","), np.uint8)
    at_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
    at_b = np.arange(len(b)) + last_a[group_b] + 1
    ids[at_a], ids[at_b] = a, b
    marks[at_a[last_a]], marks[at_b[last_b]] = ord("|"), ord(";")
    width = len(str(ids.max(initial=0)))
    text = np.empty((len(ids), width + 1), np.uint8)
    shown = np.ones(text.shape, bool)
    for k in range(width):
        power = 10 ** (width - 1 - k)
        text[:, k] = ids // power % 10 + 48
        shown[:, k] = (ids >= power) | (power == 1)
    text[:, width] = marks
    # The last token of a text has no mark behind it.
    firsts = links.first[:-1][np.diff(links.first) > 0]
    text_ends = np.concatenate([firsts[1:], links.first[-1:]]) - 1 if len(firsts) else firsts
    shown[at_b[links.b[text_ends]], width] = False
    sizes = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])
    n_tokens = np.zeros(len(links.first), np.int64)
    filled = np.flatnonzero(np.diff(links.first) > 0)
    n_tokens[filled + 1] = at_b[links.b[text_ends]] + 1
    cuts = sizes[np.maximum.accumulate(n_tokens)].astype(np.int32)
    return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(text[shown]))


def _narrow(n_ids: int) -> str:
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((mix(keys) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def stretches(a: np.ndarray, b: np.ndarray, lengths: list[np.ndarray],
              step: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The ids of one text in stretches of about ``step`` tokens that end together, and their bytes."""
    n = step
    while len(a):
        ends_a, ends_b = np.cumsum(lengths[0][a[:n]]), np.cumsum(lengths[1][b[:n]])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        if not len(common):
            n *= 2
            continue
        end = int(common[-1])
        i, j = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
        yield a[:i], b[:j], end
        a, b, n = a[i:], b[j:], step


class _Reader:
    """Aligns batches of stored ids."""

    def __init__(self, ranks: bytes, model: bytes):
        self.lengths = [np.array(list(map(len, t))) for t in (rank_bytes(ranks), piece_bytes(model))]
        self.types = [_narrow(len(x)) for x in self.lengths]

    def read(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, Aligned]]:
        """The first row, the ids of both tokenizers and the links of some texts, or of a part of a long one."""
        sizes = batch["n_bytes"].to_numpy()
        before = np.concatenate([[0], np.cumsum(sizes)])
        at = 0
        while at < len(sizes):
            to = max(at + 1, int(np.searchsorted(before, before[at] + (1 << 20), side="right")) - 1)
            a, b = (np.frombuffer(b"".join(batch[c].slice(at, to - at).to_pylist()), t)
                    for c, t in zip(("a", "b"), self.types))
            parts = ((a, b, sizes[at:to]),) if to - at > 1 or not len(a) else (
                (x, y, np.array([n])) for x, y, n in stretches(a, b, self.lengths))
            for x, y, n_bytes in parts:
                yield at, x, y, align(self.lengths[0][x], self.lengths[1][y], n_bytes)
            at = to


_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_HELD = "\x01"  # stands for a blank at which a text is not cut
#: Empty texts, those that white space begins or a blank ends, and those with signs that stand for blanks.
_UNCUT = rf"^(?:{_SPACE}|$)| $|▁|{_HELD}"


def _cut_words(texts: pa.Array) -> pa.ListArray:
    """Texts cut at every blank that has no other blank beside it and no white space after it."""
    for blanks in ("  ", _HELD + " "):
        texts = pc.replace_substring(texts, blanks, _HELD * 2)
    return pc.split_pattern(pc.replace_substring_regex(texts, f" ({_SPACE})", _HELD + r"\1"), " ")


class _Encoder:
    """Packed ids of texts, with a blank before each, from both tokenizers.

    Both always cut before a single blank that is followed by a word. So each
    distinct word between such blanks is encoded once, many of them as one text,
    and Arrow puts the ids together. The few texts this does not fit are encoded whole.
    """

    def __init__(self, ranks: bytes, model: bytes):
        library = _processor(model)
        self.tables = rank_bytes(ranks), piece_bytes(model)
        self.types = [_narrow(len(t)) for t in self.tables]
        self.arrays = [pa.array(t, pa.large_binary()) for t in self.tables]
        self.calls = (lambda text: encode_text(" " + text, ranks), lambda text: library.encode(text, num_threads=1))
        self.cuts_words = not any(b" " in piece.lstrip(b" ") for piece in self.tables[1])

    def _whole(self, texts: pa.Array) -> list[pa.Array]:
        """The ids of every text; none where a tokenizer's tokens do not stand for its bytes."""
        rows = []
        for text in texts.to_pylist():
            ids = [np.asarray(call(text), kind) for call, kind in zip(self.calls, self.types)] if text else [b"", b""]
            if text and any(b"".join(map(table.__getitem__, x.tolist())) != (" " + text).encode()
                            for table, x in zip(self.tables, ids)):
                ids = [b"", b""]
            rows.append([bytes(x) for x in ids])
        return [pa.array(x, pa.large_binary()) for x in zip(*rows)] or [pa.array([], pa.large_binary())] * 2

    def _each_word(self, k: int, words: pa.Array) -> pa.Array | None:
        """One tokenizer's ids of every word; None if its tokens do not stand for the words' bytes."""
        some = words.to_pylist()
        texts = [" ".join(some[at:at + JOINED_WORDS]) for at in range(0, len(some), JOINED_WORDS)]
        ids = np.concatenate([np.asarray(self.calls[k](t), self.types[k]) for t in texts])
        pieces = self.arrays[k].take(pa.array(ids))
        _, offsets, data = pieces.buffers()
        ends = np.frombuffer(offsets, np.int64)[:len(ids) + 1]
        word_ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
        cuts = np.searchsorted(ends, np.concatenate([[0], word_ends]))
        whole = pa.py_buffer("".join(" " + t for t in texts).encode())
        if not data.slice(0, int(ends[-1])).equals(whole) or (ends[cuts[1:]] != word_ends).any():
            return None
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [
            None, pa.py_buffer(cuts * ids.itemsize), pa.py_buffer(ids)])

    def _by_words(self, texts: pa.Array) -> list[pa.Array]:
        """As ``_whole``, by the distinct words."""
        split = _cut_words(texts)
        words = split.flatten().dictionary_encode()
        distinct = pc.replace_substring(words.dictionary, _HELD, " ")
        coded = [self._each_word(k, distinct) for k in (0, 1)] if len(texts) else [None]
        if any(x is None for x in coded):
            return self._whole(texts)
        out = []
        for x in coded:
            _, offsets, data = x.take(words.indices).buffers()
            ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()]
            out.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data]))
        return out

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """The packed ids of every text from both tokenizers."""
        texts = texts.fill_null("")
        if not self.cuts_words:
            return self._whole(texts)
        uncut = pc.match_substring_regex(texts, _UNCUT)
        order = np.argsort(uncut.to_numpy(zero_copy_only=False), kind="stable")
        places = pa.array(np.argsort(order))
        return [pa.concat_arrays(x).take(places) for x in zip(
            self._by_words(texts.filter(pc.invert(uncut))), self._whole(texts.filter(uncut)))]


def encoded_twice(docs: DataFrame, ranks: bytes, model: bytes, text: str = "text") -> DataFrame:
    """The other columns as ``doc``, ``n_bytes`` and the ids ``a`` and ``b`` of each text with a blank before it.

    All are empty where a text is, and where its tokens do not stand for its bytes.
    """
    kept = docs.select(*others(docs, text, *RESULTS))
    schema = StructType([StructField("doc", StructType(kept.schema.fields)), StructField("n_bytes", LongType()),
                         StructField("a", BinaryType()), StructField("b", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _Encoder(ranks, model)
        for batch in batches:
            for at, part in in_chunks(batch["text"], CHUNK_BYTES):
                a, b = both.encode(part)
                n_bytes = pc.add(pc.binary_length(part.fill_null("")).cast(pa.int64()), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(at, len(part)), pc.if_else(pc.greater(pc.binary_length(a), 0), n_bytes, 0),
                     a.cast(pa.binary()), b.cast(pa.binary())], schema.names)

    return docs.select(F.struct(*others(docs, text, *RESULTS)).alias("doc"), col(text).alias("text")).mapInArrow(
        encode, schema)


def _distinct_pairs(ids: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``pair``: each linked pair of ids once."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = _Reader(ranks, model), np.zeros(0, np.uint64)
        for batch in batches:
            for _, a, b, links in reader.read(batch):
                keys = np.unique(_keys(a[links.a], b[links.b]))
                at = np.minimum(np.searchsorted(seen, keys), max(len(seen) - 1, 0))
                new = keys[seen[at] != keys] if len(seen) else keys
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64))], ["pair"])
                # Forgetting pairs only repeats them.
                seen = np.union1d(seen, new) if len(seen) <= PART_PAIRS else keys

    return ids.select("n_bytes", "a", "b").mapInArrow(pairs, "pair long").distinct()


@lru_cache(maxsize=4)
def _hash_part(folder: str, part: int) -> tuple[PerfectHash, np.ndarray]:
    """One part's hash, and its keys in the order of their numbers."""
    store, root = fs.FileSystem.from_uri(folder)
    row = pq.read_table(f"{root}/part={part}", filesystem=store, partitioning=None).to_pylist()[0]
    return PerfectHash.from_bytes(row["hash"]), np.frombuffer(row["keys"], "<u8")


@lru_cache(maxsize=4)
def _count_part(folder: str, part: int, n: int) -> np.ndarray:
    """The counts of one part's pairs in the order of their numbers."""
    store, root = fs.FileSystem.from_uri(folder)
    counts = np.zeros(n, np.int64)
    for row in pq.read_table(f"{root}/part={part}", filesystem=store, partitioning=None).to_pylist():
        values = np.frombuffer(row["counts"], "<i8")
        counts[row["first"]:][:len(values)] = values
    return counts


def _numbers(folder: str, part: int, keys: np.ndarray) -> np.ndarray:
    """The numbers of pairs of one part, proved by its keys."""
    numbering, known = _hash_part(folder, part)
    at = numbering.number(keys)
    if (at < 0).any() or (known[at] != keys).any():
        raise ValueError("a pair of ids has no number")
    return at


def _hashes(pairs: DataFrame, parts: int) -> str:
    """A folder with the hash and the keys of every part of ``pairs``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            part, keys = table["part"].to_numpy(), table["pair"].to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
            for lo, hi in zip(cuts, cuts[1:]):
                numbering = PerfectHash.of(keys[lo:hi])
                ordered = np.empty(hi - lo, "<u8")
                ordered[numbering.number(keys[lo:hi])] = keys[lo:hi]
                yield pa.RecordBatch.from_pydict(
                    {"part": [int(part[lo])], "hash": [numbering.to_bytes()], "keys": [ordered.tobytes()]})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part = _part_of(b["pair"].to_numpy().view(np.uint64), parts)
            yield pa.RecordBatch.from_arrays([b["pair"], pa.array(part)], ["pair", "part"])

    folder = run_dir(pairs.sparkSession, "pair-hashes")
    (pairs.mapInArrow(placed, "pair long, part long").repartition("part").sortWithinPartitions("part")
     .mapInArrow(build, "part long, hash binary, keys binary").write.partitionBy("part").parquet(folder))
    return folder


def _counts(ids: DataFrame, ranks: bytes, model: bytes, hashes: str, parts: int) -> DataFrame:
    """Links per pair as dense vectors: ``part``, the ``first`` number and its following ``counts``."""
    block, most_held = BLOCK, HELD_LINKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, task = _Reader(ranks, model), TaskContext.get().partitionId()
        totals: dict[int, np.ndarray] = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []  # pairs and their parts

        def vectors() -> Iterator[pa.RecordBatch]:
            for part, total in totals.items():
                for at in range(0, len(total), block):
                    if total[at:at + block].any():
                        yield pa.RecordBatch.from_pydict({
                            "part": [part], "first": [at], "task": [task],
                            "counts": [total[at:at + block].tobytes()]})
            totals.clear()

        def add() -> Iterator[pa.RecordBatch]:
            for p in np.unique(np.concatenate([np.unique(part) for _, part in held])).tolist():
                if p not in totals and len(totals) >= 4:  # only so many vectors stay in memory
                    yield from vectors()
                total = totals.setdefault(p, np.zeros(len(_hash_part(hashes, p)[1]), "<i8"))
                for keys, part in held:  # one by one, since numbering takes many times their memory
                    np.add.at(total, _numbers(hashes, p, keys[part == p]), 1)
            held.clear()

        for batch in batches:
            for _, a, b, links in reader.read(batch):
                keys = _keys(a[links.a], b[links.b])
                held.append((keys, _part_of(keys, parts).astype(np.int32)))
                if sum(len(keys) for keys, _ in held) >= most_held:
                    yield from add()
        if held:
            yield from add()
        yield from vectors()

    schema = "part long, first long, task long, counts binary"
    rows = stored(ids.select("n_bytes", "a", "b").mapInArrow(count, schema), "pair-counts")
    tasks = (rows.agg(F.max("task")).first()[0] or 0) + 1
    while True:
        fewer = -(-tasks // CHILDREN)
        place = (F.col("task") * fewer / tasks).cast("long")
        rows = _summed(rows.select("part", "first", place.alias("task"), "counts"))
        if fewer == 1:
            return rows.drop("task")
        rows, tasks = stored(rows, "pair-counts"), fewer


def _summed(rows: DataFrame) -> DataFrame:
    """The vectors of each part, place and task added up."""
    place = ["part", "first", "task"]

    def row(key: list[int], total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({**{c: [x] for c, x in zip(place, key)}, "counts": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None
        for batch in batches:
            for *at, counts in zip(*(batch[c].to_pylist() for c in place), batch["counts"]):
                vector = np.frombuffer(counts.as_buffer(), "<i8")
                if at == key:
                    total += vector
                    continue
                if key:
                    yield row(key, total)
                key, total = at, vector.copy()
        if key:
            yield row(key, total)

    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(
        add, "part long, first long, task long, counts binary")


def _most_links(counts: DataFrame, hashes: str, n_ids: int) -> np.ndarray:
    """For every id of the second tokenizer the highest count of its pairs; as many as its vocabulary has."""
    def most(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(n_ids, np.int64)
        for batch in batches:
            for part, first, raw in zip(*(batch[c].to_pylist() for c in ("part", "first", "counts"))):
                values = np.frombuffer(raw, "<i8")
                keys = _hash_part(hashes, part)[1][first:][:len(values)]
                np.maximum.at(best, (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), values)
        used = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(best[used])], ["id", "most"])

    out = np.zeros(n_ids, np.int64)
    for r in counts.mapInArrow(most, "id long, most long").groupBy("id").agg(F.max("most").alias("most")).collect():
        out[r["id"]] = r["most"]
    return out


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without their text, with how the tokens of two tokenizers meet in it.

    ``ranks`` is the content of a byte-level rank file (A), ``model`` that of a
    sentencepiece model (B), which puts a blank before each text; A gets the
    same blank. No special tokens are added or recognised. Adds

    - ``n_a``, ``n_b``: tokens; ``n_links``: pairs of tokens that overlap;
    - ``groups``: the ids between common ends, as ``a1,a2|b1;a3|b2,b3``, and ``n_groups``;
    - ``count_sum``: over the links, how many links of the corpus join the same two ids;
    - ``n_best``: links of which no other pair with the same B id has more.

    A null or empty text has no tokens, and neither has one whose tokens do not
    stand for exactly its bytes. Repeated rows count each time.
    """
    ids = stored(encoded_twice(docs, ranks, model, text), "token-ids")
    pairs = stored(_distinct_pairs(ids, ranks, model), "id-pairs")
    parts = max(1, -(-pairs.count() // PART_PAIRS))
    hashes = _hashes(pairs, parts)
    folder = run_dir(docs.sparkSession, "pair-totals")
    counts = _counts(ids, ranks, model, hashes, parts)
    counts.write.partitionBy("part").parquet(folder)
    most = _most_links(docs.sparkSession.read.schema(counts.schema).parquet(folder), hashes, len(piece_bytes(model)))
    schema = StructType([ids.schema["doc"], *(StructField(x, LongType()) for x in RESULTS[:-1]),
                         StructField("groups", StringType())])

    def judged(a: np.ndarray, b: np.ndarray, links: Aligned) -> tuple[np.ndarray, np.ndarray]:
        keys = _keys(a[links.a], b[links.b])
        part, found = _part_of(keys, parts), np.empty(len(keys), np.int64)
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            found[own] = _count_part(folder, int(p), len(_hash_part(hashes, int(p))[1]))[
                _numbers(hashes, int(p), keys[own])]
        return found, found == most[b[links.b]]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(ranks, model)
        for batch in batches:
            for at, parts in groupby(reader.read(batch), key=itemgetter(0)):
                sums, groups = [], []
                for _, a, b, links in parts:
                    count, best = judged(a, b, links)
                    totals = [np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[links.first]
                              for x in (links.common, np.ones(len(count)), best, count)]
                    sums.append(np.diff(totals))
                    groups.append(written_groups(a, b, links))
                if len(groups) > 1:  # the stretches of one text
                    groups = [pa.array([";".join(g[0].as_py() for g in groups)])]
                n = len(groups[0])
                n_tokens = [pc.divide(pc.binary_length(batch[c].slice(at, n)), np.dtype(t).itemsize).cast(pa.int64())
                            for c, t in zip(("a", "b"), reader.types)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(at, n), *n_tokens, *map(pa.array, np.sum(sums, axis=0)), groups[0]], schema.names)

    return ids.mapInArrow(look_up, schema).select("doc.*", *RESULTS)
