"""Operators on extracted document tables: shape checks, forward fill,
row stitching, ordered concatenation and per-document offsets.

Every grouping and window leads with the document id. After one
``repartition(doc_id)`` the whole chain runs without another exchange, and a
document is bounded by the page range it was extracted from, so no partition
key can grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_document(rows: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """Hash-partition rows by document; every later step of the stitching chain
    works within a document and needs no further shuffle."""
    return rows.repartition(doc_col)


def first_copy(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one of the rows equal in ``keys`` (rows equal in the keys are copies)."""
    return rows.dropDuplicates(keys)


def select_tables(rows: DataFrame, indices: list[int]) -> DataFrame:
    """Rows of the tables with the given 0-based indices."""
    return rows.filter(F.col("table_idx").isin(*indices))


def document_shape(rows: DataFrame, tables: tuple[int, int] = (1, 2), width: int = 10,
                   doc_col: str = "doc_id") -> DataFrame:
    """Per row: whether its document has each table and only rows of ``width`` cells there.

    Computed with whole-document windows, so it adds no shuffle to rows
    already partitioned by document.
    """
    doc = Window.partitionBy(doc_col)
    in_tables = F.col("table_idx").isin(*tables)
    first, second = tables
    return rows.withColumns({
        "__has_first": F.max((F.col("table_idx") == first).cast("int")).over(doc) == 1,
        "__has_second": F.max((F.col("table_idx") == second).cast("int")).over(doc) == 1,
        "__bad_width": F.max((in_tables & (F.size("cells") != width)).cast("int")).over(doc) == 1,
        "__n_tables": F.size(F.collect_set("table_idx").over(doc)).cast("long"),
        "__max_width": F.max(F.when(in_tables, F.size("cells"))).over(doc),
    })


def shape_reason(first_idx: int = 1, second_idx: int = 2) -> Column:
    """Reject reason from ``document_shape`` columns; NULL for an accepted document."""
    return (F.when(~F.col("__has_first"), F.lit(f"missing_table_{first_idx}"))
            .when(~F.col("__has_second"), F.lit(f"missing_table_{second_idx}"))
            .when(F.col("__bad_width"), F.lit("bad_width")))


def forward_fill(df: DataFrame, col: str, by: list[str], order: list[str]) -> DataFrame:
    """Replace ``col`` by its last non-NULL value at or above each row."""
    w = (Window.partitionBy(*by).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(col, F.last(col, ignorenulls=True).over(w))


def drop_orphans(df: DataFrame, key: str) -> DataFrame:
    """Drop rows the fill left without a key (rows above the first keyed row)."""
    return df.filter(F.col(key).isNotNull())


def concat_ordered(c: str, order: str, sep: str = " ") -> Column:
    """Aggregate: non-NULL fragments joined in ``order``; '' when all are NULL."""
    frags = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(c).alias("v"))))
    return F.array_join(F.transform(frags, lambda x: x["v"]), sep)


def first_valid(c: str, order: str) -> Column:
    """Aggregate: the earliest non-NULL value in ``order``; NULL when all are NULL."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def stitch_rows(df: DataFrame, by: list[str], order: str, concat: list[str],
                first: list[str]) -> DataFrame:
    """Collapse the physical rows of one record: ordered concatenation for ``concat``
    columns, first non-NULL value for ``first`` columns."""
    aggs = [concat_ordered(c, order).alias(c) for c in concat]
    aggs += [first_valid(c, order).alias(c) for c in first]
    return df.groupBy(*by).agg(*aggs)


def numeric_order(c: str) -> list[Column]:
    """Order keys for text holding a number: numeric value, non-numeric first, then text."""
    return [F.col(c).try_cast("double").asc_nulls_first(), F.col(c).asc_nulls_first()]


def skip_first(df: DataFrame, by: list[str], order: list[Column], n: int = 1) -> DataFrame:
    """Drop the first ``n`` rows of each group in ``order`` (a per-group offset)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") > n).drop("__rn")


def append_tables(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by name, duplicates kept, missing columns as NULL."""
    return a.unionByName(b, allowMissingColumns=True)


def profile_tables(rows: DataFrame) -> DataFrame:
    """Per document and table: page, rows, cell-count range, numbered rows and
    the document's table count."""
    per_table = rows.groupBy("doc_id", "table_idx").agg(
        F.min("page").alias("page"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.size("cells")).alias("min_cells"),
        F.max(F.size("cells")).alias("max_cells"),
        F.count(F.get("cells", 0)).alias("numbered_rows"),
    )
    doc = Window.partitionBy("doc_id")
    return per_table.withColumn("tables_in_doc", F.count(F.lit(1)).over(doc))


def first_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows of every document table that come first; row numbers must not repeat in a table."""
    place = F.row_number().over(Window.partitionBy("doc_id", "table_idx").orderBy("row_idx"))
    return (rows.select("doc_id", "table_idx", "row_idx", "cells").withColumn("__place", place)
            .filter(F.col("__place") <= n).drop("__place"))
