"""Continuous loads: landing files merged into the staging tables as they arrive.

Each micro-batch is cleaned, typed and merged exactly as the batch load does,
as a staging-table load named after the stream and the batch id. A batch that
Spark replays after a failure carries the same id and the same files, so its
load either already committed (and is skipped) or is written again from
scratch; together with the stream checkpoint every input row is processed
exactly once and each staging table always equals one batch load of the files
seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagecraft.plans import readings as R
from stagecraft.plans import tweets as TW
from stagecraft.sources.staging import StagingTable


def _start(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stage_tweet_stream(lines: DataFrame, table: StagingTable, checkpoint: str, quarantine: str,
                       name: str = "tweet_data_stream", available_now: bool = True) -> StreamingQuery:
    """Merge a stream of log lines (``source_file, line_no, line``) into ``tweet_data``;
    rows with an invalid date go to ``quarantine`` per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tweets = TW.tweets_from_lines(batch)
        TW.rejected_tweets(tweets).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        valid = TW.typed_tweets(tweets).filter(F.col("date").isNotNull()).select(*TW.STAGED)
        table.merge(valid, f"{name}-{batch_id}", within="date")

    return _start(lines, handle, checkpoint, name, available_now)


def stage_reading_stream(raw: DataFrame, table: StagingTable, checkpoint: str,
                         name: str = "warehouse_temperature_stream",
                         available_now: bool = True) -> StreamingQuery:
    """Merge a stream of export rows (``sensor_readings`` shape) into ``warehouse_temperature``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = R.typed_readings(R.cleaned_readings(batch)).select(*R.STAGED)
        table.merge(typed, f"{name}-{batch_id}", within="noted_date")

    return _start(raw, handle, checkpoint, name, available_now)
