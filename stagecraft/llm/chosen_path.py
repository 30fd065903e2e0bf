"""Near duplicates by a chosen-path join on word n-grams.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
reaches the threshold. Finding the links takes three steps:

1. Texts are split recursively on sampled tokens. A token is one of the MinHash
   values of a text, so two texts share each with a probability equal to their
   similarity. A path of sampled tokens leads to a bucket; a text follows
   ``1 / threshold`` tokens on average at every node, so a linked pair stays
   together on some path with a probability that is known beforehand, and the
   splitting is repeated until it reaches the target recall.
2. Small buckets are compared by brute force on the MinHash values. Larger ones
   are split further; one that stays large is taken as similar as a whole.
   Texts found similar, directly or through others, form a candidate group.
3. The n-gram sets of a candidate group are compared exactly, in blocks where the
   group is large. To count links, each pair is compared once. Where only the
   classes are asked for, every block is compared within itself and with a few
   representatives of its group; only texts that this leaves outside the largest
   class of their group meet all others. For copies of one text that work grows
   with their number, not with its square.

Copies of a text are one text in all of this.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stagecraft.llm.columns import col, others, stored, unused
from stagecraft.llm.words import find_words, in_chunks, mix, windows
from stagecraft.operators.blocks import whole_groups
from stagecraft.operators.graph import connected_components

TOKENS = 64
LEVELS = 3  # taken between two counts of the buckets
DEPTH = 6
BUCKET = 128
GROUP_TEXTS, GROUP_GRAMS = 1000, 1 << 20
REPRESENTATIVES = 4
_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def runs_for(recall: float, threshold: float, depth: int = DEPTH) -> int:
    """Repetitions after which a pair at the threshold has met with probability ``recall``."""
    sure, extra = int(1 / threshold), 1 / threshold % 1
    meet = 1.0
    for _ in range(depth):
        miss = 1 - threshold * meet
        meet = 1 - miss ** sure * (1 - extra + extra * miss)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _sketch(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of n-grams, and ``TOKENS`` MinHash values, of every text."""
    grams, first = windows(find_words(texts), n)
    low = np.zeros((len(texts), TOKENS), "<u4")
    has = np.flatnonzero(np.diff(first))
    if len(has):
        for k, factor in enumerate(_FACTORS):
            low[has, k] = np.minimum.reduceat((grams * factor) >> np.uint64(32), first[has])
    return np.diff(first), low


def split(tokens: np.ndarray, path: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``LEVELS`` levels of splitting: row numbers and the paths each row takes."""
    row = np.arange(len(path))
    for _ in range(LEVELS):
        draw = mix(path + np.uint64(0x632BE59BD9B4E019))
        n = np.floor(1 / threshold + (draw >> np.uint64(11)) / (1 << 53)).astype(np.int64)
        child = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        row, path, draw = np.repeat(row, n), np.repeat(path, n), np.repeat(draw, n)
        # Distinct tokens for the children of one node.
        chosen = ((mix(draw) % np.uint64(TOKENS)).astype(np.int64) + child * 13) % TOKENS
        path = mix(path * np.uint64(0x9FB21C651E98DF25) + (chosen.astype(np.uint64) << np.uint64(32))
                   + tokens[row, chosen])
    return row, path


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each item's component, for ``n`` items and links ``a, b``."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _tokens(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, TOKENS)


def _stars(nodes: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    moved = low != np.arange(len(low))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[low[moved]])], ["src", "dst"])


def candidate_links(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links ``src, dst`` that connect all texts (``node, tokens``) likely to be similar."""
    runs = runs_for(recall, threshold)
    close = threshold - 3 * math.sqrt(threshold * (1 - threshold) / TOKENS)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            nodes, tokens = b["node"].to_numpy(), _tokens(b["tokens"])
            for run in range(runs):
                row, path = split(tokens, mix(np.full(len(b), run + 1, np.uint64)), threshold)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(path.view(np.int64)), pa.array(nodes[row])], ["path", "node"])

    def deeper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, path = split(_tokens(b["tokens"]), b["path"].to_numpy().view(np.uint64), threshold)
            yield pa.RecordBatch.from_arrays(
                [pa.array(path.view(np.int64)), pa.array(b["node"].to_numpy()[row])], ["path", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "path"):
            path, nodes, tokens = table["path"].to_numpy(), table["node"].to_numpy(), _tokens(table["tokens"])
            a, b = [], []
            for step in range(1, BUCKET):
                at = np.flatnonzero(path[step:] == path[:-step])
                if not len(at):
                    break
                at = at[(tokens[at] == tokens[at + step]).mean(axis=1) >= close]
                a.append(at)
                b.append(at + step)
            if a:
                yield _stars(nodes, joined(len(nodes), np.concatenate(a), np.concatenate(b)))

    found = []
    placed = stored(texts.mapInArrow(start, "path long, node long"), "paths")
    for level in range(LEVELS, DEPTH + 1, LEVELS):
        sizes = placed.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"))
        shared = placed.join(sizes.filter("n > 1"), "path")
        small = shared.filter(F.col("n") <= BUCKET).select("path", "node").join(texts, "node")
        found.append(small.repartition("path").sortWithinPartitions("path")
                     .mapInArrow(compare, "src long, dst long"))
        large = shared.filter(F.col("n") > BUCKET)
        if level == DEPTH:
            found.append(large.select(F.col("node").alias("src"), F.col("low").alias("dst")))
        else:
            placed = stored(large.select("path", "node").join(texts, "node")
                            .select("path", "node", "tokens").mapInArrow(deeper, "path long, node long"), "paths")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """The number of n-grams every two sets share."""
    doc = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, gram, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1  # n-grams of a single set are left out
    doc, gram = doc[count[gram] > 1], column[gram[count[gram] > 1]]
    order = np.argsort(gram, kind="stable")
    doc, gram = doc[order], gram[order]
    shared = np.zeros((len(grams), len(grams)), np.float32)
    width = 4096
    for at in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        lo, hi = np.searchsorted(gram, [at, at + width])
        held = np.zeros((len(grams), width), np.float32)
        held[doc[lo:hi], gram[lo:hi] - at] = 1
        shared += held @ held.T
    return shared


def exact_links(groups: DataFrame, threshold: float) -> DataFrame:
    """Links counted per text: ``node, n_links, low``, in parts that have to be added up.

    ``groups`` has ``node``, ``grams`` (sorted distinct n-gram hashes), its
    ``place`` and the number of its block; every two texts are compared in the
    place of their two blocks alone.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place"):
            place, node = table["place"].to_numpy(), table["node"].to_numpy()
            block, crossed = table["block"].to_numpy(), table["crossed"].to_numpy()
            raw = table["grams"]
            cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1), len(place)]
            for lo, hi in zip(cuts, cuts[1:]):
                grams = [np.frombuffer(raw[i].as_buffer(), np.uint64) for i in range(lo, hi)]
                shared, n = _overlaps(grams), np.array([len(g) for g in grams])
                similar = shared >= threshold * (n[:, None] + n[None, :] - shared) - 1e-3
                np.fill_diagonal(similar, False)
                if crossed[lo]:
                    similar &= block[lo:hi, None] != block[None, lo:hi]
                a, b = np.nonzero(similar)
                low = joined(hi - lo, a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[lo:hi]), pa.array(similar.sum(axis=1)), pa.array(node[lo:hi][low])],
                    ["node", "n_links", "low"])

    return (groups.repartition("place").sortWithinPartitions("place")
            .mapInArrow(count, "node long, n_links long, low long"))


def n_blocks(chosen: Column | bool = True) -> Column:
    """The number of blocks for the ``chosen`` texts of a group."""
    texts, grams = (F.sum(F.when(F.lit(chosen), value).otherwise(0)) for value in (F.lit(1), F.col("n")))
    return F.greatest(F.ceil(grams / GROUP_GRAMS), F.ceil(texts / GROUP_TEXTS)).cast("int")


def up_to(n: Column) -> Column:
    """The numbers of ``n`` blocks, of which there may be none."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def in_places(members: DataFrame, partners: Column) -> DataFrame:
    """``members`` once for each of the blocks ``partners`` that their own block is compared with."""
    return members.select("*", F.explode(partners).alias("other")).select(
        "node", "grams", "block", (F.col("block") != F.col("other")).alias("crossed"),
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("place"))


def linked_classes(sized: DataFrame, with_grams: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame:
    """``node, component`` of the texts of all candidate groups, connected by exact links.

    ``sized`` has each text's ``node``, its number ``n`` of n-grams and its
    candidate group ``component``; ``with_grams`` adds the n-gram sets to such rows.
    """
    def connected(links: DataFrame) -> DataFrame:
        return connected_components(sized.sparkSession, links.select(
            F.col("node").alias("src"), F.col("low").alias("dst")))

    spokes = F.array(*(F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(REPRESENTATIVES)))
    groups = sized.groupBy("component").agg(n_blocks().alias("blocks"), spokes.alias("spokes"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    first = with_grams(sized.join(groups, "component").withColumn(
        "in", F.when(F.array_contains("spokes", F.col("node")), up_to(F.col("blocks"))).otherwise(F.array(own)))
        .drop("spokes")).withColumn("block", F.explode("in"))
    links = stored(exact_links(in_places(first, F.array("block")), threshold), "links")
    classes = connected(links)

    # Texts outside the largest class of a group of several blocks may have links to other blocks.
    placed = sized.join(groups.filter("blocks > 1").select("component"), "component").join(
        classes.withColumnRenamed("component", "class"), "node")
    largest = (placed.groupBy("component", "class").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("component").agg(F.max_by("class", F.struct("size", "class")).alias("largest"),
                                         F.count(F.lit(1)).alias("classes"))
               .filter("classes > 1"))
    left = stored(placed.join(largest, "component").withColumn("outside", F.col("class") != F.col("largest")), "left")
    if left.isEmpty():
        return classes
    parts = left.groupBy("component").agg(n_blocks(F.col("outside")).alias("outer"),
                                          n_blocks(~F.col("outside")).alias("inner"))
    block = F.when(F.col("outside"), F.pmod(F.xxhash64("node"), "outer")).otherwise(
        F.col("outer") + F.pmod(F.xxhash64("node"), "inner")).cast("int")
    rest = with_grams(left.join(parts, "component").withColumn("block", block))
    partners = up_to(F.col("outer") + F.when(F.col("outside"), F.col("inner")).otherwise(0))
    more = stored(exact_links(in_places(rest, partners), threshold), "links")
    return connected(links.unionByName(more))


def counted_classes(sized: DataFrame, with_grams: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame:
    """As ``linked_classes``, with the number of links ``n_links`` of every text."""
    groups = sized.groupBy("component").agg(n_blocks().alias("blocks"))
    members = with_grams(sized.join(groups, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    links = stored(exact_links(in_places(members, up_to(F.col("blocks"))), threshold), "links")
    classes = connected_components(sized.sparkSession, links.select(
        F.col("node").alias("src"), F.col("low").alias("dst")))
    return classes.join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999,
                           id: str = "doc_id", text: str = "text", count_links: bool = True) -> DataFrame:
    """One row per distinct text: ``digest, first_id, n_copies, component, class, n_links``.

    ``class`` is the smallest id of all documents whose texts are equal or
    connected by links, ``n_links`` the number of different texts linked to
    this one (left out unless ``count_links``, which takes time that grows with
    the square of a class's size). Words end at ASCII white space; a text of
    fewer than ``n`` words is a single n-gram. Texts without words (null, empty,
    blank) have no links; null and empty are one text.
    """
    content = F.coalesce(col(text), F.lit(""))
    rows = docs.select(col(id).alias("id"), F.unhex(F.md5(content.cast("binary"))).alias("digest"),
                       content.alias("content"))

    @arrow_udf("n long, tokens binary")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = [_sketch(part, n) for _, part in in_chunks(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([int(x) for p in parts for x in p[0]], pa.int64()),
             pa.array([x.tobytes() for p in parts for x in p[1]], pa.binary())], ["n", "tokens"])

    @arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in in_chunks(texts):
            g, first = windows(find_words(part), n)
            out += [np.unique(g[a:b]).tobytes() for a, b in zip(first, first[1:])]
        return pa.array(out, pa.binary())

    def with_grams(texts: DataFrame) -> DataFrame:
        return (rows.select("digest", "content").dropDuplicates(["digest"]).join(texts, "digest")
                .select(*others(texts, "digest"), grams("content").alias("grams")))

    texts = stored(
        rows.select("id", "digest", sketch("content").alias("s")).groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_copies"), F.first("s").alias("s"))
        .select("digest", "first_id", "n_copies", "s.n", "s.tokens",
                F.monotonically_increasing_id().alias("node")), "texts")
    candidates = candidate_links(texts.filter("n > 0").select("node", "tokens"), threshold, recall)
    groups = connected_components(docs.sparkSession, candidates)
    sized = stored(groups.join(texts.select("node", "digest", "n"), "node"), "groups")
    linked = (counted_classes if count_links else linked_classes)(sized, with_grams, threshold)
    placed = (texts.select("digest", "first_id", "n_copies", "node").join(linked, "node", "left")
              .withColumn("component", F.coalesce("component", "node")).drop("node"))
    if count_links:
        placed = placed.withColumn("n_links", F.coalesce("n_links", F.lit(0)))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("class"))
    return placed.join(lowest, "component")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: its id, ``class``, ``n_copies`` and ``n_links``."""
    classes = near_duplicate_classes(docs, id=id, text=text, **options)
    digest = F.unhex(F.md5(F.coalesce(col(text), F.lit("")).cast("binary")))
    return (docs.select(col(id), digest.alias("digest")).join(classes, "digest")
            .select(col(id), "class", "n_copies", "n_links"))


def one_per_class(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of every class: that with the smallest id, nulls last."""
    classes = near_duplicate_classes(docs, id=id, text=text, count_links=False, **options)
    held = unused(docs, "digest")
    kept = (classes.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "digest")).alias("k"))
            .select(F.col("k.digest").alias(held), F.col("k.first_id").alias(held + "_id")))
    digest = F.unhex(F.md5(F.coalesce(col(text), F.lit("")).cast("binary")))
    return (docs.withColumn(held, digest)
            .join(kept, [held]).filter(col(id).eqNullSafe(F.col(held + "_id")))
            .dropDuplicates([held]).select(*others(docs)))
