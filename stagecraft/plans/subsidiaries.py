"""Subsidiary records from financial-statement document tables.

Table 1 of a document holds wrapped records: a row with a number starts a
record and unnumbered rows below continue its name, activity or location.
Table 2 holds one row per record. The extraction stitches table 1, drops its
first record (a header remnant in these documents), appends table 2 and cleans
text and amounts; the staging step types the values and merges them into
``financial_statement``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions import text as T
from stagecraft.functions import values as V
from stagecraft.operators import tables as ops
from stagecraft.schemas import FINANCIAL_STATEMENT, SUBSIDIARY_CELLS, SUBSIDIARY_HEADER
from stagecraft.session import run_dir
from stagecraft.sources.files import write_structured
from stagecraft.sources.staging import StagingTable
from stagecraft.sources.tables import read_table, stored

STAGED = [f.name for f in FINANCIAL_STATEMENT.fields]
TEXT_CELLS = ["nama", "kegiatan_usaha", "lokasi", "status_operasi"]


def prepared_rows(table_rows: DataFrame) -> DataFrame:
    """Rows with copies removed, partitioned by document, with the document's shape columns.

    Copies are removed first, with map-side partial aggregation, so a row
    repeated many times reaches the shuffle at most once per map task; only
    distinct rows, bounded per document, are then shuffled by document.
    """
    rows = ops.first_copy(table_rows.select("doc_id", "page", "table_idx", "row_idx", "cells"),
                          ["doc_id", "table_idx", "row_idx"])
    return ops.document_shape(ops.by_document(rows))


def document_rejects(table_rows: DataFrame) -> DataFrame:
    """Documents the extraction rejects: ``doc_id, reason, n_tables, max_width``."""
    shaped = prepared_rows(table_rows).withColumn("reason", ops.shape_reason())
    return (shaped.filter(F.col("reason").isNotNull())
            .groupBy("doc_id")
            .agg(F.first("reason").alias("reason"),
                 F.first("__n_tables").alias("n_tables"),
                 F.first("__max_width").alias("max_width")))


def _cells(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "table_idx", "row_idx",
                     *[F.get("cells", i).alias(name) for i, name in enumerate(SUBSIDIARY_CELLS)])


def stitched_records(table_rows: DataFrame, skip: int = 1, squash_activity: bool = True) -> DataFrame:
    """One row per subsidiary as text: ``doc_id, table_idx, row_idx, no`` and the nine cells.

    ``row_idx`` is the row's place in table 2, and null for stitched rows of table 1.
    """
    shaped = prepared_rows(table_rows)
    accepted = shaped.filter(ops.shape_reason().isNull())
    cells = _cells(ops.select_tables(accepted, [1, 2]))

    first = cells.filter(F.col("table_idx") == 1)
    first = ops.forward_fill(first, "no", ["doc_id"], ["row_idx"])
    first = ops.drop_orphans(first, "no")
    first = ops.stitch_rows(first, ["doc_id", "table_idx", "no"], "row_idx",
                            concat=["nama", "kegiatan_usaha"],
                            first=list(SUBSIDIARY_CELLS[3:]))
    if squash_activity:
        first = first.withColumn("kegiatan_usaha", T.remove_spaces("kegiatan_usaha"))
    first = ops.skip_first(first, ["doc_id"], ops.numeric_order("no"), skip)

    second = cells.filter(F.col("table_idx") == 2)
    records = ops.append_tables(first, second)
    return records.select(
        "doc_id", "table_idx", "row_idx", "no",
        *[T.clean_text(c).alias(c) if c in TEXT_CELLS
          else T.strip_thousands(c).alias(c) if c == "jumlah_aset"
          else F.col(c)
          for c in SUBSIDIARY_CELLS[1:]],
    )


def row_outcomes(table_rows: DataFrame) -> DataFrame:
    """Every document row with what the extraction makes of it.

    ``outcome`` is ``rejected`` with its document, ``ignored`` outside tables 1
    and 2, ``orphan`` above the first number, ``skipped`` with the first record,
    ``record`` where a record starts, or ``continued``. The last two have the
    record's ``no``, ``nama`` and ``kegiatan_usaha``.
    """
    number = F.get("cells", 0)
    filled = F.last(number, ignorenulls=True).over(Window.partitionBy("doc_id", "table_idx").orderBy("row_idx"))
    in_first = F.col("table_idx") == 1

    def place(no: Column) -> Column:
        """What ties a row to its record: the number in table 1, the row itself in table 2."""
        return F.when(in_first, F.concat(F.lit("no "), no)).otherwise(F.concat(F.lit("row "), F.col("row_idx")))

    rows = (prepared_rows(table_rows).withColumn("filled", filled)
            .select("doc_id", "table_idx", "row_idx", "cells", ops.shape_reason().alias("reason"),
                    place(F.col("filled")).alias("place")))
    records = stitched_records(table_rows).select(
        "doc_id", "table_idx", place(F.col("no")).alias("place"), F.struct("no", "nama", "kegiatan_usaha").alias("record"))
    starts = F.min("row_idx").over(Window.partitionBy("doc_id", "table_idx", "place")) == F.col("row_idx")
    outcome = (F.when(F.col("reason").isNotNull(), "rejected").when(~F.col("table_idx").isin(1, 2), "ignored")
               .when(F.col("place").isNull(), "orphan").when(F.col("record").isNull(), "skipped")
               .when(starts, "record").otherwise("continued"))
    return rows.join(records, ["doc_id", "table_idx", "place"], "left").select(
        "doc_id", "table_idx", "row_idx", "cells", outcome.alias("outcome"), "record.*")


def typed_records(records: DataFrame) -> DataFrame:
    """Typed staging values plus ``reject_reason`` for a value that does not cast."""
    clean = records.select("doc_id", "table_idx", "no",
                           *[V.null_tokens(c).alias(c) for c in SUBSIDIARY_CELLS[1:]])
    year, amount, pct = (V.parse_year("tahun_komersil"), V.parse_amount("jumlah_aset"),
                         V.parse_percent("persentase"))
    reason = (F.when(F.col("tahun_komersil").isNotNull() & year.isNull(), F.lit("bad_year"))
              .when(F.col("jumlah_aset").isNotNull() & amount.isNull(), F.lit("bad_amount"))
              .when(F.col("persentase").isNotNull() & pct.isNull(), F.lit("bad_percent")))
    return clean.select(
        "doc_id", "table_idx", "no",
        "nama", "kegiatan_usaha", "lokasi",
        year.alias("tahun_komersil"), "status_operasi", amount.alias("jumlah_aset"),
        "satuan", "mata_uang", pct.alias("persentase"),
        reason.alias("reject_reason"),
        F.col("tahun_komersil").alias("raw_tahun_komersil"),
        F.col("jumlah_aset").alias("raw_jumlah_aset"),
        F.col("persentase").alias("raw_persentase"),
    )


def subsidiaries(table_rows: DataFrame) -> DataFrame:
    """Typed records that cast cleanly, with ``doc_id``, ``table_idx`` and ``no`` kept."""
    typed = typed_records(stitched_records(table_rows))
    return typed.filter(F.col("reject_reason").isNull()).select("doc_id", "table_idx", "no", *STAGED)


def filing_parts(doc_col: str = "doc_id") -> dict:
    """Period and issuer of a document named ``FS-<period>-<issuer>.pdf``."""
    pat = r"^FS-([0-9]{4}-[IV]+)-(.+)\.pdf$"
    return {"period": F.regexp_extract(F.col(doc_col), pat, 1),
            "issuer": F.regexp_extract(F.col(doc_col), pat, 2)}


def period_rank(c: str = "period"):
    """Sortable key of a period ``yyyy-I``/``yyyy-II``: year, then the number."""
    year = F.regexp_extract(F.col(c), r"^([0-9]{4})", 1).cast("int")
    numeral = F.regexp_extract(F.col(c), r"-([IV]+)$", 1)
    return year * 10 + F.array_position(F.array(*map(F.lit, ("I", "II", "III", "IV"))), numeral)


# --- jobs over a dataset folder ---------------------------------------------

def extract_subsidiaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stitch every document's tables, quarantine rejected documents and write one
    structured CSV per document; returns the stitched records."""
    rows = read_table(spark, base_dir, "pdf_table_rows")
    out = run_dir(spark, "extract_subsidiaries")
    records = stored(stitched_records(rows), "records")
    write_extracted(records, rows, out)
    return records.drop("row_idx")


def write_extracted(records: DataFrame, rows: DataFrame, out: str, files: DataFrame | None = None) -> None:
    """Structured CSVs under ``out/structured/pdf`` and rejects under ``out/quarantine``.

    A CSV holds the stitched records of table 1 by number, then table 2 as it stands.
    ``files`` may name documents without rows; rejected documents get no CSV.
    """
    rejects = f"{out}/quarantine/documents"
    document_rejects(rows).write.mode("overwrite").parquet(rejects)
    if files is not None:
        rejected = records.sparkSession.read.parquet(rejects).select(F.col("doc_id").alias(files.columns[0]))
        files = files.join(rejected, files.columns[0], "left_anti").select(T.output_name(files.columns[0]))
    numbered = records.withColumns({"file": T.output_name("doc_id"), "__n": F.col("no").try_cast("double")})
    write_structured(numbered, f"{out}/structured/pdf", "file", SUBSIDIARY_HEADER,
                     STAGED, order=["table_idx", "row_idx", "__n", "no"], files=files)


def stage(spark: SparkSession, table: StagingTable, records: DataFrame, load_id: str,
          quarantine: str, nulls_distinct: bool = False) -> dict:
    """Type stitched records and merge them into ``table`` as load ``load_id``; rejects go to ``quarantine``."""
    typed = typed_records(records)
    rejects = typed.filter(F.col("reject_reason").isNotNull())
    rejects.write.mode("overwrite").parquet(quarantine)
    rejected = spark.read.parquet(quarantine).count()
    batch = typed.filter(F.col("reject_reason").isNull()).select(*STAGED)
    added = table.merge(batch, load_id, nulls_distinct=nulls_distinct)
    return {"rows_added": added, "rows_rejected": rejected}


def _stage_job(spark: SparkSession, base_dir: str, nulls_distinct: bool) -> DataFrame:
    out = run_dir(spark, "stage_subsidiaries")
    table = StagingTable(spark, f"{out}/warehouse/financial_statement", FINANCIAL_STATEMENT,
                         read_table(spark, base_dir, "financial_statement"), indexed=True)
    records = stored(stitched_records(read_table(spark, base_dir, "pdf_table_rows")), "records")
    stage(spark, table, records, "load-1", f"{out}/quarantine/financial_statement",
          nulls_distinct=nulls_distinct)
    return table.read()


def stage_subsidiaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """``financial_statement`` after an insert-if-absent load of the typed records."""
    return _stage_job(spark, base_dir, nulls_distinct=False)


def stage_subsidiaries_nulls_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """``financial_statement`` after a load where rows holding a NULL never match."""
    return _stage_job(spark, base_dir, nulls_distinct=True)


def document_shape_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents the extraction must reject, with the reason."""
    return document_rejects(read_table(spark, base_dir, "pdf_table_rows"))


def document_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document and table: page, rows, cell-count range, numbered rows, table count."""
    rows = read_table(spark, base_dir, "pdf_table_rows")
    return ops.profile_tables(ops.first_copy(rows, ["doc_id", "table_idx", "row_idx"]))


def document_table_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five rows of every document table, to see at a glance what an extraction gave."""
    rows = read_table(spark, base_dir, "pdf_table_rows")
    return ops.first_rows(ops.first_copy(rows, ["doc_id", "table_idx", "row_idx"]))


def document_row_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every extracted document row beside what the subsidiary extraction makes of it."""
    return row_outcomes(read_table(spark, base_dir, "pdf_table_rows"))
