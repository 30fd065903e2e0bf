"""Warehouse temperature readings: cleaning, typing and the load into
``warehouse_temperature``.

Extraction trims reading ids and parses the day-first timestamp leniently,
keeping every row; staging nulls missing-value tokens, types the temperature
and merges the distinct rows. Both are narrow column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions import text as T
from stagecraft.functions import values as V
from stagecraft.schemas import WAREHOUSE_TEMPERATURE
from stagecraft.session import run_dir
from stagecraft.sources.files import write_structured
from stagecraft.sources.staging import StagingTable
from stagecraft.sources.tables import read_table, stored

STAGED = ["id", "room_id", "noted_date", "temp", "in_out"]
RAW_HEADER = ("id", "room_id", "noted_date", "temp", "in_out")


def cleaned_readings(raw: DataFrame) -> DataFrame:
    """Every raw row with ``id`` trimmed and ``noted_date`` parsed; the rest unchanged."""
    return raw.select(
        "source_file",
        V.normalize_id("id").alias("id"),
        "room_id",
        V.parse_day_first("noted_date").alias("noted_date"),
        "temp", "in_out",
    )


def typed_readings(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows typed for staging: tokens become NULL and ``temp`` a double."""
    return cleaned.select(
        "source_file",
        V.null_tokens("id").alias("id"),
        V.null_tokens("room_id").alias("room_id"),
        "noted_date",
        V.parse_temperature("temp").alias("temp"),
        V.null_tokens("in_out").alias("in_out"),
    )


def readings(raw: DataFrame) -> DataFrame:
    """Distinct typed readings with a timestamp and a temperature, ready for analytics.

    Exact repeats count once, as they would after a whole-row merge.
    """
    typed = typed_readings(cleaned_readings(raw))
    return (typed.filter(F.col("noted_date").isNotNull() & F.col("temp").isNotNull())
            .select(*STAGED).dropDuplicates(STAGED))


def write_extracted(cleaned: DataFrame, out: str, files: DataFrame | None = None) -> None:
    """One headed CSV per export file under its own name; ``files`` may name some without rows."""
    write_structured(cleaned, f"{out}/structured/csv", "source_file", RAW_HEADER, STAGED, files=files)


def stage(spark: SparkSession, table: StagingTable, cleaned: DataFrame, load_id: str) -> dict:
    """Type cleaned rows and merge them into ``table`` as load ``load_id``."""
    batch = typed_readings(cleaned).select(*STAGED)
    return {"rows_added": table.merge(batch, load_id, within="noted_date"), "rows_rejected": 0}


# --- jobs over a dataset folder ---------------------------------------------

def extract_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean every export row and write one structured CSV per export file."""
    cleaned = stored(cleaned_readings(read_table(spark, base_dir, "sensor_readings")), "readings")
    write_extracted(cleaned, run_dir(spark, "extract_readings"))
    return cleaned


def stage_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``warehouse_temperature`` after an insert-if-absent load of the typed rows."""
    out = run_dir(spark, "stage_readings")
    table = StagingTable(spark, f"{out}/warehouse/warehouse_temperature", WAREHOUSE_TEMPERATURE,
                         read_table(spark, base_dir, "warehouse_temperature"))
    cleaned = stored(cleaned_readings(read_table(spark, base_dir, "sensor_readings")), "readings")
    stage(spark, table, cleaned, "load-1")
    return table.read()


def file_day(c: str = "source_file"):
    """Day an export file covers, from ``temps-site<k>-<yyyy-MM-dd>-...``."""
    return T.name_date(c, r"temps-site[^-]*-")
