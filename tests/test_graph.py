import numpy as np
from pyspark.sql import functions as F

from stagecraft.operators.graph import connected_components, pagerank
from stagecraft.operators.ranking import global_position

# A small made-up weighted graph with a dangling node ("d") and two components.
EDGES = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "d", 1.0), ("c", "b", 3.0),
         ("x", "y", 1.0), ("y", "x", 5.0)]


def brute_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        dang = r[out == 0].sum()
        trans = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                trans += r[i] * w[i] / out[i]
        r = (1 - d) / n + d * (trans + dang / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_fixed_point(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(spark, df).collect()}
    want = brute_pagerank(EDGES)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]


def test_components_smallest_member(spark):
    df = spark.createDataFrame([(s, t) for s, t, _ in EDGES] + [("p", "q"), ("q", "r")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(spark, df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "p": "p", "q": "p", "r": "p"}


def test_components_of_a_long_path(spark):
    path = spark.range(500).select(((F.col("id") * 37) % 501).alias("src"), ((F.col("id") + 1) * 37 % 501).alias("dst"))
    other = spark.createDataFrame([(900, 900), (901, None), (None, None)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(spark, path.unionByName(other)).collect()}
    assert got == dict.fromkeys(range(501), 0) | {900: 900, 901: 901}


def test_global_position(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000)
    got = global_position(df, [F.col("v").desc(), F.col("id")], "pos").collect()
    order = sorted(((-r.v, r.id) for r in got))
    want = {oid: i + 1 for i, (_, oid) in enumerate(order)}
    assert all(r.pos == want[r.id] for r in got)


def test_positions_count_every_row_once(spark):
    rows = spark.range(0, 600_000, 1, 7).select("id", (F.hash("id") % 1000).alias("key"), F.lit("x").alias("other"))
    found = global_position(rows, [F.col("key").desc(), F.col("id")])
    assert found.columns == ["id", "key", "other", "position"]
    n, distinct, low, high = found.agg(F.count(F.lit(1)), F.countDistinct("position"), F.min("position"),
                                       F.max("position")).first()
    assert (n, distinct, low, high) == (600_000, 600_000, 1, 600_000)
    keys = [r.key for r in found.filter("position % 20000 = 0").orderBy("position").collect()]
    assert keys == sorted(keys, reverse=True)
