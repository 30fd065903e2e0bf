from decimal import Decimal

from pyspark.sql import functions as F

from stagecraft.plans import subsidiaries as S
from stagecraft.schemas import TABLE_ROWS

N = None


def row(doc, table, idx, cells, page=1):
    return (doc, page, table, idx, cells)


def cover(doc):
    return row(doc, 0, 0, ["cover"] + [N] * 9)


# Document tables made up for the test. D1 holds wrapped records, a header
# remnant, a CR inside a cell and a year written 2007.0; D2 starts table 1 with
# an unnumbered row; D3 lacks table 2; D4 has nine cells per row.
D1 = [
    cover("D1.pdf"),
    row("D1.pdf", 1, 0, [N, "header tail", N, N, N, N, N, N, N, N]),
    row("D1.pdf", 1, 1, ["1", "PT Satu", "Jasa", "Jawa", "2001", "Aktif", "1.000", "JUTAAN", "IDR", "90.0"]),
    row("D1.pdf", 1, 2, ["2", "PT Dua", "Kebun", N, N, "Tidak Aktif", "1.234.567", "JUTAAN", "IDR", "99.99"]),
    row("D1.pdf", 1, 3, [N, "Makmur", "Teh", "Riau", N, N, N, N, N, N]),
    row("D1.pdf", 1, 4, ["10", "PT Sepuluh", N, "Aceh", "2010", "Aktif", "12", "RIBUAN", "USD", "75.0"]),
    row("D1.pdf", 2, 0, ["11", "PT Sebe\rlas", "Kebun\rTeh", "Jambi", "2007.0", "Aktif", "6.250", "JUTAAN",
                         "IDR", "64.9"], page=2),
    row("D1.pdf", 1, 4, ["10", "PT Sepuluh", N, "Aceh", "2010", "Aktif", "12", "RIBUAN", "USD", "75.0"]),
]
D2 = [
    cover("D2.pdf"),
    row("D2.pdf", 1, 0, [N, "Orphan", N, N, N, N, N, N, N, N]),
    row("D2.pdf", 1, 1, ["1", "PT A", "X", "L", "2000", "Aktif", "5", "RIBUAN", "IDR", "10"]),
    row("D2.pdf", 1, 2, ["2", "PT B", "Y", "L", "2000", "Aktif", "6", "RIBUAN", "IDR", "64,9"]),
    row("D2.pdf", 2, 0, ["3", "PT C", "Z", "L", "2000", "Aktif", "-", "RIBUAN", "IDR", "20"], page=2),
]
D3 = [cover("D3.pdf"), row("D3.pdf", 1, 0, ["1", "PT A", "X", "L", "2000", "Aktif", "5", "RIBUAN", "IDR", "10"])]
D4 = [cover("D4.pdf"), row("D4.pdf", 1, 0, ["1", "PT A", "X", "L", "2000", "Aktif", "5", "RIBUAN", "IDR"]),
      row("D4.pdf", 2, 0, ["2", "PT B", "X", "L", "2000", "Aktif", "5", "RIBUAN", "IDR"], page=2)]


def rows_df(spark):
    return spark.createDataFrame(D1 + D2 + D3 + D4, TABLE_ROWS)


def test_stitched_and_typed_records(spark):
    typed = S.typed_records(S.stitched_records(rows_df(spark)))
    got = {(r.doc_id, r.no): r for r in typed.collect()}
    assert set(got) == {("D1.pdf", "2"), ("D1.pdf", "10"), ("D1.pdf", "11"), ("D2.pdf", "2"), ("D2.pdf", "3")}
    dua = got[("D1.pdf", "2")]
    assert (dua.nama, dua.kegiatan_usaha, dua.lokasi, dua.tahun_komersil, dua.status_operasi,
            dua.jumlah_aset, dua.persentase) == ("PT Dua Makmur", "KebunTeh", "Riau", None, "Tidak Aktif",
                                                 1234567, Decimal("99.99"))
    sepuluh = got[("D1.pdf", "10")]
    assert sepuluh.kegiatan_usaha is None and sepuluh.jumlah_aset == 12 and sepuluh.persentase == Decimal("75.00")
    sebelas = got[("D1.pdf", "11")]
    assert (sebelas.nama, sebelas.kegiatan_usaha, sebelas.tahun_komersil, sebelas.jumlah_aset) == \
        ("PT Sebe las", "Kebun Teh", 2007, 6250)
    assert got[("D2.pdf", "2")].reject_reason == "bad_percent"
    assert got[("D2.pdf", "3")].reject_reason == "bad_amount"


def test_fill_does_not_cross_documents(spark):
    names = {r.nama for r in S.stitched_records(rows_df(spark)).filter(F.col("doc_id") == "D2.pdf").collect()}
    assert "Orphan" not in " ".join(n for n in names if n)


def test_rejected_documents(spark):
    got = {r.doc_id: (r.reason, r.n_tables, r.max_width) for r in S.document_rejects(rows_df(spark)).collect()}
    assert got == {"D3.pdf": ("missing_table_2", 2, 10), "D4.pdf": ("bad_width", 3, 9)}


def test_stitching_dedupes_before_the_document_shuffle(spark, capsys):
    # Raw rows cross one shuffle, keyed by row and fed by a partial aggregation
    # that collapses copies map-side; that exchange is reused by both table
    # branches. Only distinct rows are then shuffled by document.
    records = S.stitched_records(rows_df(spark))
    records.collect()
    records.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    lines = [ln.lstrip(" :+-*()0123456789") for ln in final.splitlines()]
    raw = [i for i, ln in enumerate(lines)
           if ln.startswith("Exchange hashpartitioning(doc_id") and "table_idx" in ln]
    assert len(raw) == 1
    below = lines[raw[0] + 1]
    assert below.startswith(("HashAggregate", "SortAggregate")) and "partial_first" in below
    assert sum(ln.startswith("ReusedExchange") and "table_idx" in ln for ln in lines) == 1
    by_doc = [ln for ln in lines if ln.startswith("Exchange hashpartitioning(doc_id") and "REPARTITION_BY_COL" in ln]
    assert 1 <= len(by_doc) <= 2
