"""Deletes repeated runs of lines, found with a suffix array over line ids.

Every line with a word is one symbol; a line that occurs once cannot be part of
a repeat and ends every run. The suffixes that start at the other lines are
sorted by prefix doubling: the rank of a suffix by its first ``2 h`` lines
follows from sorting pairs of ranks by ``h`` lines. No run that counts needs a
prefix of more lines than it must have words, so the number of rounds is fixed.

Suffixes with the same prefix form an interval of the suffix array. For the
shortest prefix, or the shortest ending, of a run that has enough words, two
overlapping ranks name the interval; all of its members but the earliest start
a later copy. Together these stretches cover every repeated run that is long
enough, whole and exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stagecraft.llm.columns import col, stored, unused
from stagecraft.llm.words import byte_classes, find_words, in_chunks
from stagecraft.operators.blocks import whole_groups

_LINES = byte_classes(b"\n")
_WORD = r"[^\x20\x09-\x0D]"


def _lines(texts: pa.Array) -> pa.Array:
    """For every text its lines with a word: number, hash and number of words."""
    lines, words = find_words(texts, _LINES), find_words(texts)
    n_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    breaks = np.flatnonzero(lines.data == 10)
    number = np.searchsorted(breaks, lines.starts) - np.repeat(
        np.searchsorted(breaks, lines.texts[:-1]), np.diff(lines.first))
    kept = n_words > 0
    first = np.concatenate([[0], np.cumsum(kept)])[lines.first]
    rows = pa.StructArray.from_arrays(
        [pa.array(number[kept].astype(np.int32)), pa.array(lines.hashes[kept].view(np.int64)),
         pa.array(n_words[kept].astype(np.int32))], ["line", "symbol", "words"])
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), rows)


def ranked(pairs: DataFrame) -> DataFrame:
    """Distinct ``a, b`` with ``rank``, their position in the order of both.

    Each range of the order is numbered on its own and moved up by the sizes of
    the ranges before it, of which there are as many as partitions.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b["a"], b["b"], pa.array(np.full(len(b), part, np.int32)), pa.array(np.arange(at, at + len(b)))],
                ["a", "b", "part", "at"])
            at += len(b)

    rows = stored(pairs.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
                  .mapInArrow(number, "a long, b long, part int, at long"), "ranks")
    sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "part").select("a", "b", (F.col("before") + F.col("at")).alias("rank"))


def suffix_ranks(symbols: DataFrame, rounds: int) -> DataFrame:
    """``symbols`` (``node, at, rank0``) with ``rank1`` to ``rank<rounds>``.

    ``rank<k>`` orders the suffixes by their first ``2 ** k`` symbols, and is
    null where fewer follow without a gap in ``at``.
    """
    for k in range(rounds):
        h, along = 1 << k, Window.partitionBy("node").orderBy("at")
        paired = symbols.withColumn("next", F.when(
            F.lead("at", h).over(along) == F.col("at") + h, F.lead(f"rank{k}", h).over(along)))
        ranks = ranked(paired.filter(f"next is not null and rank{k} is not null")
                       .select(F.col(f"rank{k}").alias("a"), F.col("next").alias("b")).distinct())
        symbols = stored(
            paired.join(ranks, (F.col(f"rank{k}") == F.col("a")) & (F.col("next") == F.col("b")), "left")
            .drop("next", "a", "b").withColumnRenamed("rank", f"rank{k + 1}"), "suffixes")
    return symbols


def _stretches(at: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shortest stretches ``[start, end)`` of at least ``least`` words, from every start and end."""
    total = np.concatenate([[0], np.cumsum(words)])
    n = len(words)
    forward = np.searchsorted(total, total[:-1] + least)
    backward = np.searchsorted(total, total[1:] - least, side="right") - 1
    start = np.concatenate([np.arange(n)[forward <= n], backward[backward >= 0]])
    end = np.concatenate([forward[forward <= n], np.arange(1, n + 1)[backward >= 0]])
    gapless = at[end - 1] - at[start] == end - 1 - start
    both = np.unique(np.stack([start[gapless], end[gapless]]), axis=1)
    return both[0], both[1]


def repeated_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Later copies ``node, first_line, last_line`` of runs of lines with enough words.

    ``texts`` has one row per text: ``node``, its place in the order of texts
    ``first_id`` (ties by ``node``), and ``lines``. A copy that overlaps the
    first occurrence of its run is none.
    """
    rounds = max(0, min_words.bit_length() - 1)
    lines = texts.select("node", "first_id", F.posexplode("lines").alias("at", "l")).select(
        "node", "first_id", "at", "l.line", "l.symbol", "l.words")
    again = lines.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("symbol")
    symbols = stored(lines.join(again, "symbol").withColumnRenamed("symbol", "rank0"), "lines")
    suffixes = suffix_ranks(symbols, rounds)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, at = table["node"].to_numpy(), table["at"].to_numpy()
            words, line = table["words"].to_numpy(), table["line"].to_numpy()
            ranks = np.stack([table[f"rank{k}"].fill_null(0).to_numpy() for k in range(rounds + 1)])
            # Texts are kept apart by gaps between their positions.
            place = at + (np.cumsum(np.concatenate([[0], node[1:] != node[:-1]])) << 32)
            start, end = _stretches(place, words, min_words)
            level = np.frexp(end - start)[1] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (
                    (end - start).astype(np.int32), ranks[level, start], ranks[level, end - (1 << level)],
                    node[start], line[start], line[end - 1])] + [table["first_id"].combine_chunks().take(pa.array(start))],
                ["size", "a", "b", "node", "first_line", "last_line", "first_id"])

    kind = texts.schema["first_id"].dataType.simpleString()
    found = stored(suffixes.repartition("node").sortWithinPartitions("node", "at").mapInArrow(
        stretches, f"size int, a long, b long, node long, first_line int, last_line int, first_id {kind}"), "stretches")
    interval = ["size", "a", "b"]
    earliest = (found.groupBy(*interval).agg(F.count(F.lit(1)).alias("n"), F.min(
        F.struct("first_id", "node", "first_line", "last_line")).alias("first")).filter("n > 1"))
    return found.join(earliest, interval).filter(
        (F.col("node") != F.col("first.node")) | (F.col("first_line") > F.col("first.last_line"))).select(
        "node", "first_line", "last_line").distinct()


def drop_repeated_runs(docs: DataFrame, min_words: int = 50, id: str = "doc_id", text: str = "text",
                       result: str = "deleted_lines") -> DataFrame:
    """``docs`` without later copies of line runs, and ``result``, the deleted lines' numbers from 0.

    A run is one or more lines that follow each other, lines without words
    aside, and hold ``min_words`` words in all. Lines without words stay. Its first occurrence, by
    document id and then by line, stays. A text that equals an earlier one
    becomes empty if it has ``min_words`` words. Rows equal in id and text are
    one occurrence. Null texts stay null.
    """
    content = F.coalesce(col(text), F.lit(""))
    digest = F.unhex(F.md5(content.cast("binary")))

    @arrow_udf("array<struct<line: int, symbol: long, words: int>>")
    def lines(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_lines(part) for _, part in in_chunks(texts)])

    rows = docs.select(col(id).alias("id"), digest.alias("digest"), lines(content).alias("lines"))
    texts = stored(rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.first("lines").alias("lines"))
                   .withColumn("node", F.monotonically_increasing_id()), "texts")
    runs = repeated_runs(texts, min_words).groupBy("node").agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("runs"))
    n_words = F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"])
    held = unused(docs, "found")
    found = (texts.select("node", "digest", "first_id", (n_words >= min_words).alias("long"))
             .join(runs, "node", "left")
             .select(F.col("digest").alias(held + "_of"), F.struct("first_id", "long", "runs").alias(held)))
    joined = docs.withColumn(held + "_key", digest).join(found, F.col(held + "_key") == F.col(held + "_of"))
    lines = F.split(content, "\n")
    copy = F.col(held)["long"] & ~col(id).eqNullSafe(F.col(held)["first_id"])
    runs = F.coalesce(F.col(held)["runs"], F.array())

    def gone(line: Column, i: Column) -> Column:
        return F.exists(runs, lambda r: i.between(r["first_line"], r["last_line"])) & line.rlike(_WORD)

    deleted = F.when(copy, F.sequence(F.lit(0), F.size(lines) - 1)).when(F.size(runs) > 0, F.array_compact(
        F.transform(lines, lambda x, i: F.when(gone(x, i), i)))).otherwise(F.array().cast("array<int>"))
    kept = F.when(copy, F.lit("")).when(F.size(runs) > 0, F.array_join(
        F.filter(lines, lambda x, i: ~gone(x, i)), "\n")).otherwise(col(text))
    return joined.select(*(kept.alias(c) if c.lower() == text.lower() else col(c) for c in docs.columns
                           if c.lower() != result.lower()), deleted.alias(result))
