"""Packs token pieces of documents into sequences of limited length.

Documents longer than a sequence are cut; all others stay whole. The pieces are
packed in rounds, each of which puts every item into the fullest sequence that
still has room for it, the largest items first:

1. Every partition packs its own pieces.
2. Sequences that are nearly full are done. The others become items, and the
   partitions form a tree: a parent packs what its children left over.
3. This repeats until one partition is left, or until the rest is spread over
   as few partitions as its size allows.

So the bulk of the pieces never leaves its first partition, and no task gets
more than a bounded number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from stagecraft.llm.bpe import encode_text
from stagecraft.llm.columns import col, others, stored
from stagecraft.llm.words import in_chunks
from stagecraft.operators.blocks import whole_groups

BLOCK_ITEMS, BLOCK_BYTES = 1 << 18, 1 << 26
CHILDREN = 16
NEARLY_FULL = 0.99


def token_pieces(docs: DataFrame, ranks: bytes, end_id: int, capacity: int,
                 special: dict[str, int] | None = None, text: str = "text") -> DataFrame:
    """``docs`` without their text, one row per piece of at most ``capacity`` tokens.

    Every document is encoded whole and ends with ``end_id``; a null or empty
    text has only that token. ``special`` gives the ids of strings that the
    vocabulary treats as one token. Adds ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length`` and the packed ``token_ids``. Only
    the first piece of a document that is cut may be shorter than ``capacity``.
    """
    marks = special or {}

    def encoded(part: str, left: list[str]) -> list[np.ndarray]:
        if not left:
            return [encode_text(part, ranks)] if part else []
        out = []
        for k, inner in enumerate(part.split(left[0])):
            out += [np.array([marks[left[0]]])] * (k > 0) + encoded(inner, left[1:])
        return out

    made = ["piece", "start", "length", "token_ids"]
    kept = docs.select(*others(docs, text, *made))
    schema = StructType([StructField("doc", StructType(kept.schema.fields)), StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("token_ids", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, texts in in_chunks(b["text"]):
                row, piece, start, ids = [], [], [], []
                for i, t in enumerate(texts, at):
                    tokens = np.concatenate([*encoded(t.as_py() or "", list(marks)), [end_id]]).astype("<u4")
                    cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens), capacity)]
                    row += [i] * len(cuts)
                    piece += range(len(cuts))
                    start += cuts
                    ids += [x.tobytes() for x in np.split(tokens, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [b["doc"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], schema.names)

    return (docs.select(F.struct(*others(docs, text, *made)).alias("doc"), col(text).alias("text"))
            .mapInArrow(cut, schema).select("doc.*", *made))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of every item, the largest first, each in the fullest bin with room."""
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by their room
    rooms = n_bins = 0  # bit r of rooms is set while a bin has room r
    order = np.argsort(-sizes, kind="stable")
    found = np.empty((2, len(sizes)), np.int64)
    placed = []
    for size in sizes[order].tolist():
        fit = rooms >> size
        if fit:
            room = size + (fit & -fit).bit_length() - 1
            b = bins[room].pop()
            if not bins[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, n_bins
            n_bins += 1
        placed.append((b, capacity - room))
        if room > size:
            bins[room - size].append(b)
            rooms |= 1 << (room - size)
    found[:, order] = np.array(placed, np.int64).reshape(-1, 2).T
    return found[0], found[1]


def _packed(table: pa.Table, capacity: int) -> pa.Table:
    """Rows of whole sequences, packed into fewer; a new sequence keeps the id of one of its members."""
    ids, size, offset = (table[c].to_numpy() for c in ("sequence_id", "size", "offset"))
    members, first, of = np.unique(ids, return_index=True, return_inverse=True)
    used = table["used"].to_numpy()[first]
    bins, place = best_fit(np.minimum(used, capacity), capacity)
    total = np.bincount(bins, used).astype(np.int64)
    name = np.full(len(total), np.iinfo(np.int64).max)
    np.minimum.at(name, bins, members)
    return pa.table([table["item"], pa.array(size), table["part"], pa.array(name[bins[of]]),
                     pa.array(offset + place[of]), pa.array(total[bins[of]])], table.schema.names)


def pack(items: DataFrame, capacity: int, size: Column | str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, in few sequences of ``capacity`` at most.

    Items of one sequence follow each other without a gap from offset 0. Null
    and negative sizes take no room; an item larger than ``capacity`` has a
    sequence of its own. Equal rows are separate items.
    """
    schema = StructType([
        StructField("item", StructType(items.select(*others(items, "sequence_id", "offset")).schema.fields)),
        StructField("size", LongType()), StructField("part", IntegerType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("used", LongType())])

    def locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, held = TaskContext.get().partitionId(), 0, []

        def packed() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            n, sizes = len(rows), rows["size"]
            table = pa.table(
                [rows["item"], sizes, pa.array(np.full(n, part, np.int32)),
                 pa.array(np.arange(at, at + n) + (part << 40)), pa.array(np.zeros(n, np.int64)), sizes],
                schema.names)
            yield from _packed(table, capacity).to_batches()

        for b in batches:
            held.append(b)
            if sum(map(len, held)) >= BLOCK_ITEMS or sum(x.nbytes for x in held) >= BLOCK_BYTES:
                yield from packed()
                at, held = at + sum(map(len, held)), []
        if sum(map(len, held)):
            yield from packed()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            part = table["part"].to_numpy()
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
            for lo, hi in zip(cuts, cuts[1:]):
                yield from _packed(table.slice(lo, hi - lo), capacity).to_batches()

    room = F.greatest(F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)), F.lit(0)).cast("long")
    rows = stored(items.select(F.struct(*others(items, "sequence_id", "offset")).alias("item"), room.alias("size"))
                  .mapInArrow(locally, schema), "packed")
    full = F.col("used") >= int(NEARLY_FULL * capacity)
    done, parts = [rows.filter(full)], None
    while True:
        rows = rows.filter(~full)
        count, last = rows.agg(F.count(F.lit(1)), F.max("part")).first()
        parts = parts or (last or 0) + 1
        fewer = max(-(-parts // CHILDREN), -(-count // BLOCK_ITEMS))
        if not count or fewer >= parts:
            break
        parent = F.floor(F.col("part").cast("long") * fewer / parts).cast("int")
        rows = stored(rows.withColumn("part", parent).repartition(fewer, "part").sortWithinPartitions("part")
                      .mapInArrow(merged, schema), "packed")
        done.append(rows.filter(full))
        parts = fewer
    out = rows
    for more in done:
        out = out.unionByName(more)
    return out.select("item.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence of packed pieces: ``sequence_id``, ``n_tokens`` and the joined ``token_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda joined, p: F.concat(joined, p["token_ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ids.alias("token_ids"))
