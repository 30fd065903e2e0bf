"""Health of the staging tables: null profiles and compaction of repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.operators.merge import compact
from stagecraft.schemas import STAGING, staged_columns
from stagecraft.session import run_dir
from stagecraft.sources.staging import StagingTable
from stagecraft.sources.tables import read_table

TABLES = ("tweet_data", "warehouse_temperature", "financial_statement")


def null_profile(name: str, table: DataFrame) -> DataFrame:
    """One row per column: the table's row count and the column's NULL count.

    One aggregation pass computes every column's count, then ``stack`` turns
    the single row into one row per column.
    """
    cols = table.columns
    counts = table.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', __c{i}" for i, c in enumerate(cols))
    stacked = counts.selectExpr("__rows", f"stack({len(cols)}, {pairs}) AS (column_name, present)")
    return stacked.select(F.lit(name).alias("table_name"), "column_name",
                          F.col("__rows").alias("rows"),
                          (F.col("__rows") - F.col("present")).alias("nulls"))


def staging_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts per column of the three staging tables."""
    parts = [null_profile(n, read_table(spark, base_dir, n).select(*staged_columns(n))) for n in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_table(spark: SparkSession, source: DataFrame, target: StagingTable) -> tuple[int, int]:
    """Write ``source`` without repeated rows into ``target``; returns (rows before, after)."""
    before = source.count()
    after = target.append(compact(source), "compacted")
    return before, after


def compact_staging_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite each staging table with repeated rows collapsed and report the counts."""
    out = run_dir(spark, "compact")
    report = []
    for name in TABLES:
        source = read_table(spark, base_dir, name).select(*staged_columns(name))
        target = StagingTable(spark, f"{out}/warehouse/{name}", STAGING[name])
        before, after = compact_table(spark, source, target)
        report.append((name, before, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")
