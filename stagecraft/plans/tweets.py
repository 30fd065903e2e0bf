"""Tweets from pipe-delimited log lines, and their load into ``tweet_data``.

A log line reads ``[yyyy-MM-dd HH:mm:ss] | @handle | text``. Extraction keeps
lines with exactly three fields, slices the date text out of the first,
replaces every character outside the allowed set with a space in the handle
and the text, and writes one structured CSV per log file. Staging rejects
dates that are not real calendar dates and merges the distinct
``(date, username, tweet)`` rows into ``tweet_data``.

All of it is narrow, built-in column expressions: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions import text as T
from stagecraft.functions import values as V
from stagecraft.schemas import TWEET_DATA, TWEET_HEADER
from stagecraft.session import run_dir
from stagecraft.sources.files import write_structured
from stagecraft.sources.staging import StagingTable
from stagecraft.sources.tables import read_table, stored

STAGED = ["date", "username", "tweet"]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Each line with its normalised text, blank flag and fields."""
    text = T.normalize_terminator("line")
    return lines.withColumns({
        "__text": text,
        "__blank": T.is_blank(text),
        "__parts": T.split_fields(text),
    })


def tweets_from_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, date, username, tweet`` for every kept line."""
    p = parsed_lines(lines)
    kept = p.filter(~F.col("__blank") & (F.size("__parts") == 3))
    parts = F.col("__parts")
    return kept.select(
        "source_file", "line_no",
        T.bracket_date(T.field(parts, 0)).alias("date"),
        T.sanitize_username(T.field(parts, 1)).alias("username"),
        T.sanitize_text(T.field(parts, 2)).alias("tweet"),
    )


def kept_fields(lines: DataFrame) -> DataFrame:
    """Kept lines with their raw fields: ``source_file, line_no, f0, f1, f2``."""
    p = parsed_lines(lines)
    kept = p.filter(~F.col("__blank") & (F.size("__parts") == 3))
    return kept.select("source_file", "line_no",
                       *[T.field(F.col("__parts"), i).alias(f"f{i}") for i in range(3)])


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines the extraction drops: ``source_file, line_no, reason, n_fields, line``."""
    p = parsed_lines(lines)
    reason = (F.when(F.col("__blank"), F.lit("blank"))
              .when(F.size("__parts") != 3, F.lit("field_count")))
    n_fields = F.when(F.col("__blank"), F.lit(1)).otherwise(F.size("__parts"))
    return (p.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", n_fields.cast("int").alias("n_fields"), "line"))


def typed_tweets(tweets: DataFrame) -> DataFrame:
    """Extracted tweets with ``date`` typed (NULL when not a real yyyy-MM-dd date)."""
    return tweets.withColumn("date_text", F.col("date")).withColumn("date", V.parse_iso_date("date"))


def valid_tweets(lines: DataFrame) -> DataFrame:
    """Extracted tweets whose date is valid, with ``date`` typed."""
    return typed_tweets(tweets_from_lines(lines)).filter(F.col("date").isNotNull())


def rejected_tweets(tweets: DataFrame) -> DataFrame:
    """Extracted tweets whose date is not valid: ``source_file, line_no, date, reason``."""
    typed = typed_tweets(tweets)
    return (typed.filter(F.col("date").isNull())
            .select("source_file", "line_no", F.col("date_text").alias("date"),
                    F.lit("invalid_date").alias("reason")))


def write_extracted(tweets: DataFrame, out: str, files: DataFrame) -> None:
    """One headed CSV (Date, Username, Tweet) per log file in ``files``, padding kept."""
    write_structured(tweets.withColumn("file", T.output_name("source_file")),
                     f"{out}/structured/txt", "file", TWEET_HEADER, STAGED, order=["line_no"],
                     files=files.select(T.output_name(files.columns[0])))


def stage(spark: SparkSession, table: StagingTable, tweets: DataFrame, load_id: str,
          quarantine: str) -> dict:
    """Quarantine extracted tweets with invalid dates and merge the rest into ``table``
    as load ``load_id``."""
    rejected_tweets(tweets).write.mode("overwrite").parquet(quarantine)
    rejected = spark.read.parquet(quarantine).count()
    batch = typed_tweets(tweets).filter(F.col("date").isNotNull()).select(*STAGED)
    added = table.merge(batch, load_id, within="date")
    return {"rows_added": added, "rows_rejected": rejected}


# --- jobs over a dataset folder ---------------------------------------------

def extract_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every log line and write one structured CSV per log file."""
    lines = read_table(spark, base_dir, "tweet_lines")
    tweets = stored(tweets_from_lines(lines), "tweets")
    write_extracted(tweets, run_dir(spark, "extract_tweets"), lines.select("source_file"))
    return tweets


def stage_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """``tweet_data`` after an insert-if-absent load of the extracted tweets."""
    out = run_dir(spark, "stage_tweets")
    table = StagingTable(spark, f"{out}/warehouse/tweet_data", TWEET_DATA,
                         read_table(spark, base_dir, "tweet_data"))
    tweets = stored(tweets_from_lines(read_table(spark, base_dir, "tweet_lines")), "tweets")
    stage(spark, table, tweets, "load-1", f"{out}/quarantine/tweet_data")
    return table.read()


def tweet_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines the extraction drops, with the reason."""
    return quarantined_lines(read_table(spark, base_dir, "tweet_lines"))
