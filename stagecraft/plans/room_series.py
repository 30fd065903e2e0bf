"""Hourly room temperatures over time: gapless series, sensors that drift away from
the others, and daily means that late exports revised.

Readings are averaged per room, position and hour first, which every task does
for its own readings before the shuffle. What follows works on one row an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions import text as T
from stagecraft.functions import time as TM
from stagecraft.operators.blocks import with_next
from stagecraft.plans import inbox
from stagecraft.plans import readings as R
from stagecraft.plans.reading_analytics import is_fault
from stagecraft.sources.tables import read_table


def hourly_means(readings: DataFrame) -> DataFrame:
    """``room, in_out, hour, temp``: mean temperature without faults, spellings of a room taken together."""
    sound = readings.filter(F.col("room_id").isNotNull() & F.col("in_out").isin("In", "Out") & ~is_fault())
    return (sound.groupBy(F.lower(T.strip("room_id")).alias("room"), "in_out", TM.hour_of("noted_date").alias("hour"))
            .agg(F.avg("temp").alias("temp")))


def filled_hours(hourly: DataFrame) -> DataFrame:
    """Every hour from a series' first to its last; missing ones on the line between their neighbours."""
    number = TM.epoch_seconds("hour") / 3600
    known = with_next(hourly.withColumn("at", number.cast("long")), ["room", "in_out"], "at",
                      F.date_trunc("month", F.to_date("hour")))
    gap = F.coalesce(F.col("next.at") - F.col("at"), F.lit(1))
    steps = known.withColumn("gap", gap).withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gap") - 1)))
    slope = (F.col("next.temp") - F.col("temp")) / F.col("gap")
    return steps.select(
        "room", "in_out", TM.from_epoch_seconds((F.col("at") + F.col("k")) * 3600).alias("hour"),
        F.when(F.col("k") == 0, F.col("temp")).otherwise(F.col("temp") + slope * F.col("k")).alias("temp"),
        (F.col("k") == 0).alias("measured"))


def drift(hourly: DataFrame) -> DataFrame:
    """Per room and day the mean deviation from the other rooms, as it is and without lasting differences.

    The mean of the others follows from the sum and number of all rooms of an
    hour, so rooms are never paired.
    """
    usual = hourly.groupBy("room", "in_out").agg(F.avg("temp").alias("usual"))
    centred = hourly.join(usual, ["room", "in_out"]).withColumn("centred", F.col("temp") - F.col("usual"))
    together = Window.partitionBy("in_out", "hour")
    n = F.count(F.lit(1)).over(together)

    def from_others(c: str):
        return F.col(c) - (F.sum(c).over(together) - F.col(c)) / (n - 1)

    compared = (centred.withColumn("n", n).withColumns(
        {"deviation": F.when(n > 1, from_others("temp")), "drift": F.when(n > 1, from_others("centred"))})
        .filter(F.col("n") > 1))
    return compared.groupBy("room", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("deviation").alias("deviation"), F.avg("drift").alias("drift"))


def revisions(raw: DataFrame, entries: DataFrame) -> DataFrame:
    """Readings and mean temperature of every room and day, as known after each day that brought new ones.

    A reading becomes known with the first export that holds it.
    """
    typed = R.typed_readings(R.cleaned_readings(raw)).filter("noted_date is not null and temp is not null")
    known = (typed.join(inbox.arrivals(entries, "csv").withColumnRenamed("file_name", "source_file"), "source_file")
             .groupBy(*R.STAGED).agg(F.min("arrival_date").alias("known_on")))
    daily = known.groupBy("room_id", F.to_date("noted_date").alias("day"), "known_on").agg(
        F.count(F.lit(1)).alias("new_readings"), F.sum("temp").alias("total"))
    so_far = Window.partitionBy("room_id", "day").orderBy("known_on")
    readings = F.sum("new_readings").over(so_far)
    return daily.select("room_id", "day", "known_on", "new_readings", readings.alias("readings"),
                        (F.sum("total").over(so_far) / readings).alias("avg_temp"))


# --- jobs over a dataset folder ---------------------------------------------

def _hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_means(R.readings(read_table(spark, base_dir, "sensor_readings")))


def room_hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gapless hourly temperatures per room and position."""
    return filled_hours(_hourly(spark, base_dir))


def room_sensor_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each room departs from the others per day, to find sensors out of calibration."""
    return drift(_hourly(spark, base_dir))


def room_day_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each room's daily mean moved as late exports arrived."""
    return revisions(read_table(spark, base_dir, "sensor_readings"), read_table(spark, base_dir, "inbox_files"))
