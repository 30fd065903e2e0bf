"""Prepares a document corpus for training a language model, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go
on, with the columns of the documents table; the last returns token ids. What a
stage returns is written as Parquet and read back before the next one starts,
so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import bpe, chosen_path, line_runs, mixing, quality
from stagecraft.llm.columns import stored, unused
from stagecraft.llm.queries import base_failed
from stagecraft.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality rules of their language reject."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", "quality")
    narrow = quality.measured(docs.select("doc_id", "lang", "text")).filter(~base_failed())
    cutoffs = quality.fit_cutoffs(narrow.join(labels, "doc_id"), F.col("quality") == 1, "lang")
    whole = quality.measured(docs.select(F.struct("*").alias("doc"), "lang", "text")).filter(~base_failed())
    return quality.accepted(whole, cutoffs, "lang").filter("accepted").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Deletes later copies of line runs, and documents of which nothing is left."""
    deleted = unused(docs, "deleted_lines")
    left = line_runs.drop_repeated_runs(docs, result=deleted).filter(
        (F.size(deleted) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return chosen_path.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Puts the documents in the order of the source mix; each written file holds a stretch of it."""
    mixed = mixing.mix(docs.select(F.struct("*").alias("doc"), "doc_id", "source",
                                   F.octet_length("text").alias("size")), size=F.col("size"))
    return (mixed.repartitionByRange("slot", "source_offset").sortWithinPartitions("slot", "source_offset")
            .select("doc.*"))


def written_order(docs: DataFrame) -> Column:
    """A number that grows along the rows of ``docs`` as they were written, file by file."""
    if not docs.inputFiles():
        return F.monotonically_increasing_id()
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return F.coalesce(part, F.lit(0)) * (1 << 40) + F.col("_metadata.row_index")


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document; sorted by ``position``, they have the order of the mix."""
    placed = docs.select("doc_id", "lang", "source", written_order(docs).alias("position"), "text")
    return bpe.encode(placed, bpe.rank_file()).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder; returns the token ids."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
