"""Token counts of texts, kept in a cache of content digests.

The cache is a Parquet folder with one row per distinct text and tokenizer
version: the digest of the text and its count. A run joins the digests of its
texts to the stored counts, encodes each distinct text that is missing once,
appends those counts and then reads every count from the cache.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stagecraft.llm.columns import col, others, unused

CACHE_SCHEMA = "digest binary, n_tokens long"


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """The content of a model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def normalised(text: Column) -> Column:
    """The content that decides a count: the text itself, null being empty."""
    return F.coalesce(text, F.lit(""))


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts below ``folder``, one row per digest; none if nothing was stored yet."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may both have stored a text.
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model: bytes, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the ids the sentencepiece model gives each whole text.

    No begin, end or other special token is added. Null counts as an empty
    text, which has 0 tokens. ``cache`` is a folder all executors reach; a
    later run with the same model encodes only texts not seen before.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(model).hexdigest()}"
    digest = unused(docs, "digest")
    content = normalised(col(text))
    key = F.unhex(F.sha2(content.cast("binary"), 256))

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = _processor(model).encode
        return pa.array([len(encode(t.as_py(), num_threads=1)) for t in texts], pa.int64())

    texts = docs.select(key.alias("digest"), content.alias("content"))
    missing = (texts.join(stored_counts(spark, folder), "digest", "left_anti")
               .dropDuplicates(["digest"]))
    missing.select("digest", count("content").alias("n_tokens")).write.mode("append").parquet(folder)
    counts = stored_counts(spark, folder).withColumnRenamed("digest", digest)
    return (docs.withColumn(digest, key).select(*others(docs, "n_tokens"), digest)
            .join(counts, digest).select(*others(docs, "n_tokens"), "n_tokens"))
