"""Column helpers that keep operators safe beside any other columns of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.session import run_dir


def col(name: str) -> Column:
    """A column by its literal name, dots and back-quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def others(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` except ``names`` (compared without case)."""
    gone = {n.lower() for n in names}
    return [col(c) for c in df.columns if c.lower() not in gone]


def with_fields(df: DataFrame, result: Column, *names: str) -> DataFrame:
    """``df`` with the fields ``names`` of a struct column, evaluated once per row."""
    held = unused(df, "result")
    return df.withColumn(held, result).select(
        *others(df, *names), *(col(held)[n].alias(n) for n in names))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost, and scan only the columns they need.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
