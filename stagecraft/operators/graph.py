"""Iterative graph algorithms on edge DataFrames: weighted PageRank and
connected components.

Each iteration is a join of the edges with the current node values followed
by an aggregation per node. Edges are hash-partitioned by source once and
reused; lineage is cut with reliable ``checkpoint()`` into the shared
checkpoint folder every few iterations, so a lost executor recomputes at most
a few iterations and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stagecraft.session import checkpoint_dir, run_dir


def _nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float | None = None,
             block: int = 10) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; returns ``node, rank``.

    ``edges`` has ``src, dst, weight``. When dangling nodes jump uniformly, as
    the teleport does, the PageRank vector is the normalised solution of
    ``y = damping * P'^T y + (1 - damping) / N`` where ``P'`` keeps only real
    out-links. That iteration needs no global sum, so ``block`` iterations
    chain into one plan (a join and an aggregation each) and run as one job,
    cut by a reliable checkpoint. Between blocks the change of the normalised
    vector is measured; the remaining error is at most a fraction
    ``damping**block / (1 - damping**block)`` of it, and iteration stops when
    every rank is within a relative 1e-5 of the fixed point by default.
    """
    checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Links by source and nodes by id share one hash layout, so an iteration
    # shuffles only its per-target sums; checkpoints keep the layout.
    links = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
             .repartition(parts, "src").checkpoint())
    nodes = _nodes(edges).repartition(parts, "node").checkpoint()
    n = nodes.count()
    if tol is None:
        shrink = damping ** block
        tol = 1e-5 * (1 - damping) / n * (1 - shrink) / shrink
    teleport = F.lit((1 - damping) / n)
    y = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    prev, prev_total = None, None
    while True:  # each block shrinks the error by damping ** block
        for _ in range(block):
            incoming = (links.join(y.select(F.col("node").alias("src"), "rank"), "src")
                        .groupBy(F.col("dst").alias("node"))
                        .agg(F.sum(F.col("rank") * F.col("share")).alias("inc")))
            y = nodes.join(incoming, "node", "left").select(
                "node", (teleport + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("rank"))
        y = y.checkpoint()
        total = y.agg(F.sum("rank")).first()[0]
        if prev is not None:
            delta = (y.join(prev.select("node", F.col("rank").alias("old")), "node")
                     .agg(F.sum(F.abs(F.col("rank") / F.lit(total) - F.col("old") / F.lit(prev_total))))
                     .first()[0])
            if delta < tol:
                break
        prev, prev_total = y, total
    return y.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Undirected connected components; returns ``node, component`` (smallest node id).

    Large-star and small-star steps in turn: every node points its larger, then
    its smaller neighbours at the smallest node it sees. Links end up leading
    straight to the smallest node of their component after a number of rounds
    that grows with the logarithm of its size, so long chains are no problem.
    The rounds go on until no link changes; each one's links are written to the
    shared checkpoint folder, so a lost executor repeats one round at most.
    ``edges`` is evaluated once.
    """
    def saved(links: DataFrame) -> tuple[DataFrame, dict]:
        """The distinct links read back, with their number and a checksum taken while writing."""
        folder, seen = run_dir(spark, "links"), Observation()
        (links.distinct().observe(seen, F.count(F.lit(1)).alias("n"),
                                  F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
         .write.parquet(folder))
        return spark.read.schema(links.schema).parquet(folder), seen.get

    def pointed(links: DataFrame, lower: DataFrame) -> DataFrame:
        """Both ends of every link ``a, b`` pointed at the smallest neighbour of ``a``."""
        return links.join(lower, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))

    def lowest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    given, now = saved(edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
                       .filter("a is not null"))
    links, before = given.filter("a != b"), None
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = lowest(both).select("a", F.least("a", "low").alias("low"))
        large = pointed(both.filter("b > a"), low).filter("a != b")
        small_low = lowest(large)
        before = now
        links, now = saved(pointed(large, small_low).unionByName(small_low.withColumnRenamed("low", "b"))
                           .filter("a != b"))
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (nodes.join(links, F.col("node") == F.col("a"), "left")
            .select("node", F.coalesce("b", "node").alias("component")))
