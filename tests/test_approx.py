"""Approximate aggregates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from stagecraft.plans import reading_analytics as RA
from stagecraft.plans import readings as R
from stagecraft.plans import tweet_analytics as TA
from stagecraft.sources.tables import read_table


def test_distinct_ids_within_three_percent(spark, data_root):
    readings = R.readings(read_table(spark, f"{data_root}/sf0.01", "sensor_readings"))
    exact = readings.groupBy("room_id").agg(F.countDistinct("id").alias("exact"))
    est = RA.approx_ids(readings)
    got = est.join(exact, est.room_id.eqNullSafe(exact.room_id), "full")
    assert got.count() == exact.count()
    for r in got.collect():
        assert abs(r.ids_est - r.exact) <= 0.03 * max(r.exact, 1), r


def test_distinct_users_within_five_percent(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "tweet_lines")
    exact = TA.per_user_daily(lines).groupBy("date").agg(F.count(F.lit(1)).alias("exact"))
    got = TA.approx_users_daily(lines).join(exact, "date", "full")
    for r in got.collect():
        assert abs(r.users_est - r.exact) <= 0.05 * max(r.exact, 1), r


def test_quantile_rank_error_within_one_percent(spark, data_root):
    readings = R.readings(read_table(spark, f"{data_root}/sf0.01", "sensor_readings"))
    est = RA.approx_percentiles(readings)
    day = readings.withColumn("day", F.to_date("noted_date"))
    joined = day.join(est, ["room_id", "day"])
    ranks = joined.groupBy("room_id", "day", "readings", "p50_est", "p95_est").agg(
        F.sum((F.col("temp") < F.col("p50_est")).cast("long")).alias("below50"),
        F.sum((F.col("temp") <= F.col("p50_est")).cast("long")).alias("upto50"),
        F.sum((F.col("temp") < F.col("p95_est")).cast("long")).alias("below95"),
        F.sum((F.col("temp") <= F.col("p95_est")).cast("long")).alias("upto95"))
    for r in ranks.collect():
        slack = 0.01 * r.readings + 1
        for q, below, upto in ((0.5, r.below50, r.upto50), (0.95, r.below95, r.upto95)):
            target = q * r.readings
            assert below - slack <= target <= upto + slack, r
    assert est.count() == day.select("room_id", "day").distinct().count()


def test_heavy_hitters_are_exact_and_complete(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "tweet_lines")
    uses = TA.hashtag_uses(lines).groupBy("tag").agg(F.sum("uses").alias("uses"))
    total = uses.agg(F.sum("uses")).first()[0]
    want = {r.tag: r.uses for r in uses.filter(F.col("uses") >= 0.01 * total).collect()}
    got = {r.tag: r.uses_est for r in TA.heavy_hitter_tags(lines).collect()}
    assert got == want
