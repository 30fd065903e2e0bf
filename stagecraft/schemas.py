"""Declared schemas of the raw inputs and the three staging tables."""

from __future__ import annotations

from pyspark.sql import types as T

TWEET_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("noted_date", T.StringType()),
    T.StructField("temp", T.StringType()),
    T.StructField("in_out", T.StringType()),
])

TABLE_ROWS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

INBOX_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

TWEET_DATA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("username", T.StringType()),
    T.StructField("tweet", T.StringType()),
])

WAREHOUSE_TEMPERATURE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("noted_date", T.TimestampNTZType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("in_out", T.StringType()),
])

FINANCIAL_STATEMENT = T.StructType([
    T.StructField("nama", T.StringType()),
    T.StructField("kegiatan_usaha", T.StringType()),
    T.StructField("lokasi", T.StringType()),
    T.StructField("tahun_komersil", T.IntegerType()),
    T.StructField("status_operasi", T.StringType()),
    T.StructField("jumlah_aset", T.LongType()),
    T.StructField("satuan", T.StringType()),
    T.StructField("mata_uang", T.StringType()),
    T.StructField("persentase", T.DecimalType(5, 2)),
])

STAGING = {
    "tweet_data": TWEET_DATA,
    "warehouse_temperature": WAREHOUSE_TEMPERATURE,
    "financial_statement": FINANCIAL_STATEMENT,
}

# Cell names of a subsidiary table row, in column order.
SUBSIDIARY_CELLS = ("no", "nama", "kegiatan_usaha", "lokasi", "tahun_komersil",
                    "status_operasi", "jumlah_aset", "satuan", "mata_uang", "persentase")

# Header of the structured subsidiary CSV, one name per staged column.
SUBSIDIARY_HEADER = ("Nama", "Kegiatan Usaha", "Lokasi", "Tahun Komersil", "Status Operasi",
                     "Jumlah Aset", "Satuan", "Mata Uang", "Persentase (%)")

# Header of the structured tweet CSV.
TWEET_HEADER = ("Date", "Username", "Tweet")


def staged_columns(name: str) -> list[str]:
    return [f.name for f in STAGING[name].fields]
