"""Jobs that apply the corpus operators to the tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import (bpe, chosen_path, hosts, licenses, line_runs, mixing, packing, quality,
                            token_alignment, token_counts, token_files)
from stagecraft.llm.columns import stored
from stagecraft.session import run_dir
from stagecraft.sources.tables import table_path

#: URL rules by host and start of the path.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
    "com/fr/": "allow", "com/de/": "block",
}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again, as digests to compare."""
    ranks = bpe.rank_file()
    ids = bpe.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    return ids.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decoded(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str, cache: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context.

    ``cache`` is the folder of counts kept between runs; without one this run
    starts a new cache and encodes every distinct text.
    """
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, token_counts.model_file(), cache or run_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in a mix in which small sources count more than their size."""
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mixing.mix(docs, size=F.col("n_bytes"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with its copies and its links to other texts."""
    return chosen_path.near_duplicates(_table(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by URL rules or else by the trust in its host."""
    return hosts.judge_urls(_table(spark, base_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what they hold, read from the files."""
    folder = run_dir(spark, "tokens")
    docs = _table(spark, base_dir, "documents")
    token_files.write_token_files(docs, token_files.tokenizer_file(), 2, folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without later copies of line runs of 50 words or more."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_runs(docs).select("doc_id", "deleted_lines", "text")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices and texts that each document holds."""
    return licenses.scan_licenses(_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def base_failed() -> Column:
    """Documents too short or too repetitive to judge: under 50 words, or over half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules of its language keep it."""
    docs = stored(quality.measured(_table(spark, base_dir, "documents").select("doc_id", "lang", "text"))
                  .drop("text"), "measures")
    labelled = docs.filter(~base_failed()).join(_table(spark, base_dir, "labels"), "doc_id")
    cutoffs = quality.fit_cutoffs(labelled, F.col("quality") == 1, "lang")
    return quality.accepted(docs, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & F.col("accepted")).alias("kept"))


def token_meetings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary meet in every document, and how usual that is."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokenizers(docs, bpe.rank_file("byte_bpe_50k.tiktoken"), token_counts.model_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))


def packed_documents(spark: SparkSession, base_dir: str, capacity: int = 1024) -> DataFrame:
    """Where every piece of every document lies when all are packed into few training sequences."""
    pieces = packing.token_pieces(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                  bpe.rank_file("byte_bpe_50k.tiktoken"), 2, capacity, {"<|endoftext|>": 50256})
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(digests, capacity)
