"""Analytics over tweet log lines: volumes, hashtags, mentions, words,
sessions, late lines and duplicate log files.

Counts that mix totals with distinct counts aggregate twice: first per line
and key (with map-side combining), then per key, so a hot account or word is
pre-aggregated in every task instead of being gathered into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions import text as T
from stagecraft.functions import time as TM
from stagecraft.functions import values as V
from stagecraft.plans import tweets as TW
from stagecraft.plans.reading_analytics import duplicate_files
from stagecraft.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tweet_lines")


def kept_with_fields(lines: DataFrame) -> DataFrame:
    """Kept lines with raw fields, extracted values, typed date and timestamp."""
    kept = TW.kept_fields(lines)
    return kept.select(
        "source_file", "line_no", "f0", "f1", "f2",
        T.bracket_date("f0").alias("date_text"),
        T.sanitize_username("f1").alias("username"),
        T.sanitize_text("f2").alias("tweet"),
        T.bracket_timestamp("f0").alias("ts"),
    ).withColumn("date", V.parse_iso_date("date_text"))


def per_user_daily(lines: DataFrame) -> DataFrame:
    valid = kept_with_fields(lines).filter(F.col("date").isNotNull())
    return (valid.groupBy("date", F.trim("username").alias("user"))
            .agg(F.count(F.lit(1)).alias("tweets"),
                 F.countDistinct("tweet").alias("distinct_tweets"),
                 F.countDistinct("source_file").alias("files")))


def approx_users_daily(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    valid = kept_with_fields(lines).filter(F.col("date").isNotNull())
    return (valid.groupBy("date")
            .agg(F.approx_count_distinct(F.trim("username"), rsd).cast("double").alias("users_est")))


def hourly_volume(lines: DataFrame) -> DataFrame:
    timed = kept_with_fields(lines).filter(F.col("ts").isNotNull())
    return (timed.groupBy(TM.hour_of("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("tweets"),
                 F.countDistinct(F.trim("username")).alias("users")))


def hashtag_uses(lines: DataFrame) -> DataFrame:
    """``date, tag, uses`` over kept lines with a valid date."""
    valid = kept_with_fields(lines).filter(F.col("date").isNotNull())
    tags = valid.select("date", F.explode(T.tag_runs("f2", "#")).alias("tag"))
    return tags.groupBy("date", "tag").agg(F.count(F.lit(1)).alias("uses"))


def top_tags_daily(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per day (ties by tag), ranked without gaps."""
    uses = hashtag_uses(lines)
    w = Window.partitionBy("date").orderBy(F.col("uses").desc(), F.col("tag").asc())
    return (uses.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def heavy_hitter_tags(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Hashtags used at least ``share`` of all hashtag occurrences, with their uses.

    Counts are exact (a partial hash aggregation), which is within any count
    error bound; the total is a scalar subquery over the same aggregated table.
    """
    per_tag = (hashtag_uses(lines).groupBy("tag").agg(F.sum("uses").alias("uses_est")))
    total = per_tag.agg(F.sum("uses_est"))
    return (per_tag.filter(F.col("uses_est") >= total.scalar() * F.lit(share))
            .select("tag", F.col("uses_est").cast("long").alias("uses_est")))


def mention_occurrences(lines: DataFrame, valid_only: bool) -> DataFrame:
    """Per kept line and mentioned account: occurrences, with date and author."""
    kept = kept_with_fields(lines)
    if valid_only:
        kept = kept.filter(F.col("date").isNotNull())
    m = kept.select("source_file", "line_no", "date", "date_text",
                    T.handle("f1").alias("author"),
                    F.explode(T.tag_runs("f2", "@")).alias("account"))
    return (m.groupBy("source_file", "line_no", "date", "date_text", "author", "account")
            .agg(F.count(F.lit(1)).alias("occ")))


def mentions_daily(lines: DataFrame) -> DataFrame:
    occ = mention_occurrences(lines, valid_only=True)
    return (occ.groupBy("date", "account")
            .agg(F.sum("occ").alias("mentions"), F.count(F.lit(1)).alias("tweets"),
                 F.countDistinct("author").alias("authors")))


def mention_graph(lines: DataFrame) -> DataFrame:
    """Weighted edges author -> mentioned account over every kept line."""
    occ = mention_occurrences(lines, valid_only=False).filter(F.col("author") != F.col("account"))
    return (occ.groupBy(F.col("author").alias("src"), F.col("account").alias("dst"))
            .agg(F.sum("occ").alias("weight"), F.min("date_text").alias("first_date"),
                 F.max("date_text").alias("last_date")))


def word_frequency(lines: DataFrame) -> DataFrame:
    """Uses, tweets and users of every word. Each line lists its words and then once more its
    different ones, so no state is kept per line, only per word and user."""
    tw = TW.tweets_from_lines(lines).select(F.trim("username").alias("user"), T.words("tweet").alias("words"))
    each = tw.select("user", F.size("words").alias("n"),
                     F.posexplode(F.concat("words", F.array_distinct("words"))).alias("at", "word"))
    per_user = each.groupBy("word", "user").agg(F.count_if(F.col("at") < F.col("n")).alias("uses"),
                                                F.count_if(F.col("at") >= F.col("n")).alias("tweets"))
    return per_user.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("tweets").alias("tweets"),
                                        F.count("user").alias("users"))


def _without_gaps(spans: DataFrame, by: list[str], gap_minutes: int) -> DataFrame:
    """Spans of time with those of a group joined that lie at most ``gap_minutes`` apart."""
    ordered = Window.partitionBy(*by).orderBy("session_start")
    gap = TM.epoch_seconds("session_start") - TM.epoch_seconds(F.lag("session_end").over(ordered))
    starts = F.when(gap <= gap_minutes * 60, 0).otherwise(1)
    return (spans.withColumn("__starts", starts)
            .withColumn("__session", F.sum("__starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*by, "__session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("events").alias("events"))
            .drop("__session"))


def sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user split by gaps longer than ``gap_minutes``.

    Equal times of a user count once. Sessions are made within each day and then
    joined across days, so no task orders all tweets of a busy user: a day
    leaves at most one span per ``gap_minutes``.
    """
    timed = kept_with_fields(lines).filter(F.col("ts").isNotNull())
    events = timed.select(F.regexp_replace(T.strip("f1"), r"^@", "").alias("user"), "ts").distinct()
    spans = events.select("user", F.to_date("ts").alias("day"), F.col("ts").alias("session_start"),
                          F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("events"))
    return _without_gaps(_without_gaps(spans, ["user", "day"], gap_minutes), ["user"], gap_minutes)


def weekly_retention(lines: DataFrame) -> DataFrame:
    """Per week of first tweets and later week: the users who tweeted in it, and their share.

    Lines are reduced to one set of weeks a user, so each user counts once a week.
    """
    valid = kept_with_fields(lines).filter(F.col("date").isNotNull())
    week = F.date_sub("date", F.weekday("date"))
    users = (valid.groupBy(T.handle("f1").alias("user"))
             .agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks")))
    active = (users.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # All users of a cohort are active in its first week.
    everyone = F.first("active_users").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return active.select("cohort_week", "weeks_later", everyone.alias("cohort_users"), "active_users",
                         (F.col("active_users") / everyone).alias("retention"))


def tag_pairs(lines: DataFrame) -> DataFrame:
    """Tweets per day that use two hashtags together; pairs are made within each line."""
    valid = kept_with_fields(lines).filter(F.col("date").isNotNull())
    tags = F.array_sort(F.array_distinct(T.tag_runs("f2", "#")))
    rest = F.slice("tags", F.lit(2), F.size("tags"))
    pairs = F.flatten(F.transform(rest, lambda b, i: F.transform(
        F.slice("tags", F.lit(1), i + 1), lambda a: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (valid.select("date", tags.alias("tags")).filter(F.size("tags") > 1)
            .select("date", F.explode(pairs).alias("p")).groupBy("date", "p.tag_a", "p.tag_b")
            .agg(F.count(F.lit(1)).alias("tweets")))


def late_lines(lines: DataFrame) -> DataFrame:
    valid = kept_with_fields(lines).filter(F.col("date").isNotNull())
    dated = valid.withColumn("file_day", T.name_date("source_file", r"tweets-.+?-"))
    days = F.datediff(F.col("file_day"), F.col("date"))
    return (dated.filter(days >= 1)
            .select("source_file", "line_no", "file_day", "date", days.cast("int").alias("days_late")))


def log_fingerprints(lines: DataFrame) -> DataFrame:
    """Per log file: line count and a 128-bit fingerprint of (line_no, line) pairs."""
    one = lines.dropDuplicates(["source_file", "line_no"])
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), "line_no", "line").cast("decimal(38,0)")
    return one.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(h1).alias("f1"), F.sum(h2).alias("f2"))


# --- jobs over a dataset folder ---------------------------------------------

def tweets_per_user_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweets, distinct tweets and files per user and day."""
    return per_user_daily(_lines(spark, base_dir))


def approx_distinct_users_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct tweeting users per day."""
    return approx_users_daily(_lines(spark, base_dir))


def tweet_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweet lines and distinct users per hour of their own timestamp."""
    return hourly_volume(_lines(spark, base_dir))


def top_hashtags_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most used hashtags per day."""
    return top_tags_daily(_lines(spark, base_dir))


def approx_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter hashtags over the whole period."""
    return heavy_hitter_tags(_lines(spark, base_dir))


def brand_mentions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily @-mentions per account: occurrences, tweets and distinct authors."""
    return mentions_daily(_lines(spark, base_dir))


def mention_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who-mentions-whom weighted edges."""
    return mention_graph(_lines(spark, base_dir))


def tweet_word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word uses, tweets and users over all extracted tweets."""
    return word_frequency(_lines(spark, base_dir))


def user_tweet_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user tweet sessions split by 30-minute silences."""
    return sessions(_lines(spark, base_dir))


def late_tweet_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweet lines dated before the day their log file covers."""
    return late_lines(_lines(spark, base_dir))


def duplicate_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log files whose whole content equals another file's."""
    return duplicate_files(log_fingerprints(_lines(spark, base_dir)), size_col="line_count")


def user_retention_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users who first tweeted in one week, how many tweet again in later weeks."""
    return weekly_retention(_lines(spark, base_dir))


def tweet_hashtag_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags used together in one tweet, counted per day."""
    return tag_pairs(_lines(spark, base_dir))
