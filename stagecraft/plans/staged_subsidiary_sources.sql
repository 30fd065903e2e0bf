-- after common/records.sql
, s AS (SELECT DISTINCT * FROM financial_statement),
f AS (SELECT DISTINCT doc_id, nama, kegiatan_usaha, lokasi, tahun_komersil, status_operasi, jumlah_aset, satuan, mata_uang, persentase FROM recs_ok)
SELECT s.*, f.doc_id FROM s LEFT JOIN f ON s.nama IS NOT DISTINCT FROM f.nama AND s.kegiatan_usaha IS NOT DISTINCT FROM f.kegiatan_usaha AND s.lokasi IS NOT DISTINCT FROM f.lokasi AND s.tahun_komersil IS NOT DISTINCT FROM f.tahun_komersil AND s.status_operasi IS NOT DISTINCT FROM f.status_operasi AND s.jumlah_aset IS NOT DISTINCT FROM f.jumlah_aset AND s.satuan IS NOT DISTINCT FROM f.satuan AND s.mata_uang IS NOT DISTINCT FROM f.mata_uang AND s.persentase IS NOT DISTINCT FROM f.persentase
