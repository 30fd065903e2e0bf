"""Streaming monitors: inbox routing, hourly tweet counts, fault alerts and
event-time room windows.

All sinks are exactly-once: file sinks record committed batches in their
metadata log, and overwrite-style sinks are rewritten from the full state of
a complete-mode aggregation on every batch. Checkpoints keep source offsets and
state, so a restart neither skips nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagecraft.functions import time as TM
from stagecraft.plans import inbox
from stagecraft.plans import readings as R
from stagecraft.plans.reading_analytics import FAULT_HIGH, FAULT_LOW
from stagecraft.plans.tweet_analytics import kept_with_fields


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def route_stream(entries: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Route each listed entry once into a Parquet sink of ``file_id, path, file_name, zone``."""
    routed = inbox.route(entries)
    writer = (routed.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def tweet_counts_streams(lines: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Running tweets and distinct users per hour, late lines included.

    Two queries share the source: a complete-mode count per hour whose whole
    (hour-sized) result replaces ``out/tweets`` each batch, and a deduplication
    of (hour, user) pairs appended to ``out/hour_users``. Read them back with
    ``tweet_counts``. No watermark is set, so no line is dropped as late.
    """
    timed = kept_with_fields(lines).filter(F.col("ts").isNotNull()).select(
        TM.hour_of("ts").alias("hour"), F.trim("username").alias("user"))

    def replace_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/tweets")

    counts = (timed.groupBy("hour").agg(F.count(F.lit(1)).alias("tweets"))
              .writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint}/tweets")
              .foreachBatch(replace_counts))
    users = (timed.dropDuplicates(["hour", "user"])
             .writeStream.format("parquet").option("path", f"{out}/hour_users")
             .option("checkpointLocation", f"{checkpoint}/hour_users").outputMode("append"))
    return [_trigger(counts, available_now).start(), _trigger(users, available_now).start()]


def tweet_counts(spark, out: str) -> DataFrame:
    """Current result of ``tweet_counts_streams``: ``hour, tweets, users``."""
    tweets = spark.read.parquet(f"{out}/tweets")
    users = spark.read.parquet(f"{out}/hour_users").groupBy("hour").agg(
        F.count(F.lit(1)).alias("users"))
    return tweets.join(users, "hour", "left").select(
        "hour", "tweets", F.coalesce("users", F.lit(0)).alias("users"))


def typed_stream(raw: DataFrame) -> DataFrame:
    return R.typed_readings(R.cleaned_readings(raw)).select(*R.STAGED)


def alert_stream(raw: DataFrame, sink: str, checkpoint: str, low: float = FAULT_LOW,
                 high: float = FAULT_HIGH, available_now: bool = True) -> StreamingQuery:
    """Append each distinct fault reading once to a Parquet alert sink."""
    typed = typed_stream(raw)
    faults = typed.filter(F.col("noted_date").isNotNull()
                          & ((F.col("temp") < low) | (F.col("temp") > high)))
    writer = (faults.dropDuplicates(R.STAGED).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def room_window_stream(raw: DataFrame, sink: str, checkpoint: str, window: str = "10 minutes",
                       watermark: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Ten-minute mean temperature per room, each window emitted once when the
    watermark passes its end; readings later than the watermark are dropped."""
    typed = typed_stream(raw).filter(F.col("noted_date").isNotNull() & F.col("temp").isNotNull())
    timed = typed.withColumn("event_time", F.col("noted_date").cast("timestamp"))
    agg = (timed.withWatermark("event_time", watermark)
           .groupBy(F.window("event_time", window).alias("w"), "room_id")
           .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"))
           .select("room_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                   F.col("w.end").cast("timestamp_ntz").alias("window_end"), "readings", "avg_temp"))
    writer = (agg.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()
