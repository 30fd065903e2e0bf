"""Readers for the input tables of a landing-folder dataset.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the landing listing ``inbox_files``, the raw rows ``tweet_lines``,
``sensor_readings`` and ``pdf_table_rows``, the labels ``tweet_labels`` and the
current staging tables ``tweet_data``, ``warehouse_temperature`` and
``financial_statement``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagecraft.session import run_dir


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back, so
    that the steps that use it do not repeat its work."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
