"""Hand-worked edges of parsing, graphs and names."""

import datetime as dt

from pyspark.sql import functions as F

from stagecraft.functions import text as T
from stagecraft.functions import values as V
from stagecraft.operators.graph import connected_components


def test_a_final_line_break_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("01-02-2026 10:00\n", "12\r", "2007.0\n", "64.9\r")], "d string, n string, y string, p string")
    got = row.select(V.parse_day_first("d"), V.parse_amount("n"), V.parse_year("y"), V.parse_percent("p")).first()
    assert list(got) == [None] * 4


def test_seconds_end_at_59(spark):
    row = spark.createDataFrame([("[2026-03-02 10:00:60]", "[2026-03-02 10:00:59]")], "a string, b string")
    got = row.select(T.bracket_timestamp("a"), T.bracket_timestamp("b")).first()
    assert list(got) == [None, dt.datetime(2026, 3, 2, 10, 0, 59)]


def test_a_long_path_is_one_component(spark):
    edges = spark.range(499).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark, edges.unionByName(spark.createDataFrame([(900, 901)], "src long, dst long")))
    assert {(r["component"], r["n"]) for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {
        (0, 500), (900, 2)}
