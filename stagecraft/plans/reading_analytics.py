"""Analytics over temperature readings.

Most reports start from ``readings``: the distinct typed rows a load would
stage, with a timestamp and a temperature. Groupings are hash aggregations
with map-side partial aggregation, so a room holding a large share of all
readings (a loading dock) is pre-aggregated in every task before the shuffle.
Per-room orderings (gaps, rolling means) first collapse readings to one row per
room and minute, and are then made day by day, so no task orders the whole
history of a room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions import time as TM
from stagecraft.functions import values as V
from stagecraft.operators.blocks import with_next
from stagecraft.plans import readings as R
from stagecraft.sources.tables import read_table

FAULT_LOW = -40.0
FAULT_HIGH = 60.0


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.readings(read_table(spark, base_dir, "sensor_readings"))


def hourly_stats(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("room_id", "in_out", TM.hour_of("noted_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"),
                 F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp")))


def in_out_gap(readings: DataFrame) -> DataFrame:
    kinds = readings.filter(F.col("in_out").isin("In", "Out"))
    is_in, is_out = F.col("in_out") == "In", F.col("in_out") == "Out"
    daily = kinds.groupBy("room_id", F.to_date("noted_date").alias("day")).agg(
        F.avg(F.when(is_in, F.col("temp"))).alias("avg_in"),
        F.avg(F.when(is_out, F.col("temp"))).alias("avg_out"),
        F.count(F.when(is_in, 1)).alias("n_in"),
        F.count(F.when(is_out, 1)).alias("n_out"),
    )
    return (daily.filter((F.col("n_in") > 0) & (F.col("n_out") > 0))
            .select("room_id", "day", "avg_in", "avg_out",
                    (F.col("avg_out") - F.col("avg_in")).alias("gap"), "n_in", "n_out"))


def is_fault(low: float = FAULT_LOW, high: float = FAULT_HIGH):
    return (F.col("temp") < low) | (F.col("temp") > high)


def excursions(readings: DataFrame, low: float = FAULT_LOW, high: float = FAULT_HIGH) -> DataFrame:
    fault = is_fault(low, high)
    daily = readings.groupBy("room_id", F.to_date("noted_date").alias("day")).agg(
        F.count(F.when(fault, 1)).alias("faults"),
        F.count(F.lit(1)).alias("readings"),
        F.min(F.when(fault, F.col("noted_date"))).alias("first_fault"),
        F.min(F.when(fault, F.col("temp"))).alias("min_fault"),
        F.max(F.when(fault, F.col("temp"))).alias("max_fault"),
    )
    return daily.filter(F.col("faults") > 0)


def daily_percentiles(readings: DataFrame) -> DataFrame:
    """Nearest-rank median and 95th percentile per room and day.

    ``percentile_disc`` keeps a value-to-count map per group, so its buffer is
    bounded by the distinct temperatures of a room-day, not by its readings.
    """
    return readings.groupBy("room_id", F.to_date("noted_date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY temp)").cast("double").alias("p50"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY temp)").cast("double").alias("p95"),
    )


def approx_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile per room and day with rank error about 1/accuracy."""
    q = F.percentile_approx("temp", [0.5, 0.95], accuracy)
    return (readings.groupBy("room_id", F.to_date("noted_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("room_id", "day", "readings",
                    F.col("q")[0].cast("double").alias("p50_est"),
                    F.col("q")[1].cast("double").alias("p95_est")))


def approx_ids(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reading ids per room by HyperLogLog++ (relative standard deviation ``rsd``)."""
    return readings.groupBy("room_id").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("ids_est"))


def latest_per_room(readings: DataFrame) -> DataFrame:
    """Most recent reading per room: latest time, then largest temp, smallest id, smallest in_out.

    ``min_by`` over a composite key is a partial aggregation, so no room's
    readings are gathered into one task.
    """
    key = F.struct(
        (-TM.epoch_seconds("noted_date")).alias("t"), (-F.col("temp")).alias("temp"),
        F.col("id").isNull().alias("id_null"), F.col("id").alias("id"),
        F.col("in_out").isNull().alias("io_null"), F.col("in_out").alias("in_out"),
    )
    row = F.struct("id", "noted_date", "temp", "in_out")
    return (readings.filter(F.col("room_id").isNotNull())
            .groupBy("room_id")
            .agg(F.min_by(row, key).alias("r"), F.count(F.lit(1)).alias("readings"))
            .select("room_id", "r.id", "r.noted_date", "r.temp", "r.in_out", "readings"))


def reading_gaps(readings: DataFrame, hours: float = 2.0) -> DataFrame:
    """Consecutive distinct reading times of a room more than ``hours`` apart."""
    times = (readings.filter(F.col("room_id").isNotNull())
             .select("room_id", F.col("noted_date").alias("gap_start")).distinct())
    paired = with_next(times, ["room_id"], "gap_start", F.to_date("gap_start")).withColumn("gap_end", F.col("next.gap_start"))
    secs = TM.epoch_seconds("gap_end") - TM.epoch_seconds("gap_start")
    return (paired.filter(secs > hours * 3600)
            .select("room_id", "gap_start", "gap_end", F.floor(secs / 60).cast("long").alias("gap_minutes")))


def rolling_day_mean(readings: DataFrame) -> DataFrame:
    """For each reading, count and mean temp of its room over the 24 hours up to it.

    Readings are summed per room and minute. The last 24 hours at a minute are
    its own day so far and, of the day before, what came later than this time
    of day. So each minute's sum takes part in its own day and in the next, and
    one task orders two days of a room at most. Both uses of the readings
    start from the same shuffled rows.
    """
    second = TM.epoch_seconds("noted_date")
    per_minute = (readings.groupBy("room_id", F.floor(second / 60).alias("minute"))
                  .agg(F.sum("temp").alias("s"), F.count(F.lit(1)).alias("n")))
    twice = per_minute.select("room_id", "s", "n", F.floor(F.col("minute") / 1440).alias("of"),
                              (F.col("minute") % 1440).alias("time"),
                              F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    placed = twice.withColumn("day", F.col("of") + F.col("later"))
    whole = Window.partitionBy("room_id", "day")
    so_far = whole.orderBy("time")  # equal times of both days together
    own, before = F.col("later") == 0, F.col("later") == 1

    def last_day(c: str) -> Column:
        here, earlier = F.when(own, F.col(c)).otherwise(0), F.when(before, F.col(c)).otherwise(0)
        return F.sum(here).over(so_far) + F.sum(earlier).over(whole) - F.sum(earlier).over(so_far)

    rolled = (placed.select("room_id", "day", "time", "later", last_day("s").alias("s"), last_day("n").alias("n"))
              .filter(own).select(F.col("room_id").alias("r_room"), (F.col("day") * 1440 + F.col("time")).alias("r_minute"),
                                  (F.col("s") / F.col("n")).alias("rolling_avg"), F.col("n").alias("rolling_n")))
    return (readings.join(rolled, F.col("room_id").eqNullSafe(F.col("r_room"))
                          & F.floor(second / 60).eqNullSafe(F.col("r_minute")))
            .select("id", "room_id", "noted_date", "temp", "in_out", "rolling_avg", "rolling_n"))


def late(raw: DataFrame) -> DataFrame:
    """Rows stamped at least a day before the day their export file covers."""
    cleaned = R.cleaned_readings(raw).filter(F.col("noted_date").isNotNull())
    dated = cleaned.withColumn("file_day", R.file_day()).withColumn(
        "days_late", F.datediff(F.col("file_day"), F.to_date("noted_date")))
    return (dated.filter(F.col("days_late") >= 1)
            .groupBy("source_file", "days_late")
            .agg(F.first("file_day").alias("file_day"), F.count(F.lit(1)).alias("readings")))


def file_quality(raw: DataFrame) -> DataFrame:
    """Per export file: rows, exact repeats and values a load turns into NULL.

    Rows are first counted per distinct content (one shuffle on the full row,
    with map-side combining of repeats), then summed per file.
    """
    cols = ["source_file", "id", "room_id", "noted_date", "temp", "in_out"]
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    sid = V.normalize_id("id")
    flags = {
        "null_id": sid.isNull() | (sid == ""),
        "bad_timestamp": F.col("noted_date").isNotNull() & V.parse_day_first("noted_date").isNull(),
        "missing_timestamp": F.col("noted_date").isNull(),
        "bad_temp": V.parse_temperature("temp").isNull(),
        "other_in_out": F.col("in_out").isNull() | ~F.col("in_out").isin("In", "Out"),
    }
    return distinct.groupBy("source_file").agg(
        F.sum("n").alias("row_count"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        *[F.sum(F.when(flag, F.col("n")).otherwise(0)).alias(name) for name, flag in flags.items()],
        F.countDistinct("room_id").alias("rooms"),
    )


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Reading ids seen with more than one (room_id, noted_date, temp, in_out)."""
    typed = R.typed_readings(R.cleaned_readings(raw)).filter(F.col("id").isNotNull())
    variant = F.struct("room_id", "noted_date", "temp", "in_out")
    return (typed.groupBy("id")
            .agg(F.countDistinct(variant).alias("variants"), F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("source_file").alias("files"))
            .filter(F.col("variants") >= 2))


def content_fingerprints(raw: DataFrame) -> DataFrame:
    """Per export file: row count and a 128-bit order-free fingerprint of its row multiset.

    Each distinct row with its repeat count is hashed twice with independent
    seeds (NULLs encoded apart from every text), and the hashes are summed per
    file as exact decimals, so equal multisets give equal fingerprints.
    """
    cols = ["id", "room_id", "noted_date", "temp", "in_out"]
    counted = raw.groupBy("source_file", *cols).agg(F.count(F.lit(1)).alias("n"))
    enc = []
    for c in cols:
        enc += [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))]
    h1 = F.xxhash64(*enc, F.col("n")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *enc, F.col("n")).cast("decimal(38,0)")
    return counted.groupBy("source_file").agg(
        F.sum("n").alias("rows"), F.sum(h1).alias("f1"), F.sum(h2).alias("f2"))


def duplicate_files(fingerprints: DataFrame, file_col: str = "source_file",
                    size_col: str = "rows") -> DataFrame:
    """Pairs of different files with equal fingerprints, ``file_a < file_b``."""
    a = fingerprints.select(*[F.col(c).alias(f"a_{c}") for c in fingerprints.columns])
    b = fingerprints.select(*[F.col(c).alias(f"b_{c}") for c in fingerprints.columns])
    keys = [c for c in fingerprints.columns if c != file_col]
    cond = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys]
    cond.append(F.col(f"a_{file_col}") < F.col(f"b_{file_col}"))
    return a.join(b, cond).select(F.col(f"a_{file_col}").alias("file_a"),
                                  F.col(f"b_{file_col}").alias("file_b"),
                                  F.col(f"a_{size_col}").alias(size_col))


# --- jobs over a dataset folder ---------------------------------------------

def room_hourly_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly count, mean, min and max temperature per room and position."""
    return hourly_stats(_readings(spark, base_dir))


def room_daily_in_out_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily outside-minus-inside mean temperature per room."""
    return in_out_gap(_readings(spark, base_dir))


def temperature_excursions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings outside the plausible range, counted per room and day."""
    return excursions(_readings(spark, base_dir))


def room_daily_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank daily median and 95th percentile per room."""
    return daily_percentiles(_readings(spark, base_dir))


def approx_room_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile per room."""
    return approx_percentiles(_readings(spark, base_dir))


def approx_distinct_ids_per_room(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct reading ids per room."""
    return approx_ids(_readings(spark, base_dir))


def latest_reading_per_room(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each room's most recent reading and its reading count."""
    return latest_per_room(_readings(spark, base_dir))


def room_reading_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods longer than two hours without a reading, per room."""
    return reading_gaps(_readings(spark, base_dir))


def room_rolling_24h_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with its room's mean temperature over the preceding 24 hours."""
    return rolling_day_mean(_readings(spark, base_dir))


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings stamped days before the day their export file covers."""
    return late(read_table(spark, base_dir, "sensor_readings"))


def readings_file_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counts per export file."""
    return file_quality(read_table(spark, base_dir, "sensor_readings"))


def reading_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading ids staged as several different rows."""
    return id_conflicts(read_table(spark, base_dir, "sensor_readings"))


def duplicate_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files whose rows equal another file's (as a multiset)."""
    return duplicate_files(content_fingerprints(read_table(spark, base_dir, "sensor_readings")))
