WITH d AS (
  SELECT DISTINCT ON (doc_id, table_idx, row_idx) * FROM pdf_table_rows
), shape AS (
  SELECT doc_id, count(DISTINCT table_idx) AS n_tables,
         max(CASE WHEN table_idx IN (1, 2) THEN len(cells) END) AS max_width,
         bool_or(table_idx = 1) AS has1, bool_or(table_idx = 2) AS has2,
         coalesce(bool_or(table_idx IN (1, 2) AND len(cells) <> 10), false) AS bad
  FROM d GROUP BY doc_id
), rej AS (
  SELECT doc_id, CASE WHEN NOT has1 THEN 'missing_table_1' WHEN NOT has2 THEN 'missing_table_2'
                      WHEN bad THEN 'bad_width' END AS reason, n_tables, max_width FROM shape
), ok AS (
  SELECT d.* FROM d JOIN rej USING (doc_id) WHERE rej.reason IS NULL AND d.table_idx IN (1, 2)
), cl AS (
  SELECT doc_id, table_idx, row_idx, cells[1] AS no, cells[2] AS nama, cells[3] AS kegiatan_usaha, cells[4] AS lokasi,
         cells[5] AS tahun_komersil, cells[6] AS status_operasi, cells[7] AS jumlah_aset, cells[8] AS satuan,
         cells[9] AS mata_uang, cells[10] AS persentase FROM ok
), t1 AS (
  SELECT * REPLACE (last_value(no IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY row_idx
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS no)
  FROM cl WHERE table_idx = 1
), g AS (
  SELECT doc_id, 1 AS table_idx, no,
    coalesce(string_agg(nama, ' ' ORDER BY row_idx), '') AS nama,
    replace(coalesce(string_agg(kegiatan_usaha, ' ' ORDER BY row_idx), ''), ' ', '') AS kegiatan_usaha,
    arg_min(lokasi, row_idx) FILTER (WHERE lokasi IS NOT NULL) AS lokasi,
    arg_min(tahun_komersil, row_idx) FILTER (WHERE tahun_komersil IS NOT NULL) AS tahun_komersil,
    arg_min(status_operasi, row_idx) FILTER (WHERE status_operasi IS NOT NULL) AS status_operasi,
    arg_min(jumlah_aset, row_idx) FILTER (WHERE jumlah_aset IS NOT NULL) AS jumlah_aset,
    arg_min(satuan, row_idx) FILTER (WHERE satuan IS NOT NULL) AS satuan,
    arg_min(mata_uang, row_idx) FILTER (WHERE mata_uang IS NOT NULL) AS mata_uang,
    arg_min(persentase, row_idx) FILTER (WHERE persentase IS NOT NULL) AS persentase
  FROM t1 WHERE no IS NOT NULL GROUP BY doc_id, no
), g2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY TRY_CAST(no AS DOUBLE) NULLS FIRST, no) AS rn FROM g)
  WHERE rn > 1
), recs AS (
  SELECT * FROM g2
  UNION ALL
  SELECT doc_id, table_idx, no, nama, kegiatan_usaha, lokasi, tahun_komersil, status_operasi, jumlah_aset,
         satuan, mata_uang, persentase FROM cl WHERE table_idx = 2
), er AS (
  SELECT doc_id, table_idx, no, regexp_replace(regexp_replace(nama, '[\r\n\t]+', ' ', 'g'), '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nama, regexp_replace(regexp_replace(kegiatan_usaha, '[\r\n\t]+', ' ', 'g'), '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS kegiatan_usaha,
         regexp_replace(regexp_replace(lokasi, '[\r\n\t]+', ' ', 'g'), '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lokasi, tahun_komersil, regexp_replace(regexp_replace(status_operasi, '[\r\n\t]+', ' ', 'g'), '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS status_operasi,
         replace(jumlah_aset, '.', '') AS jumlah_aset, satuan, mata_uang, persentase FROM recs
), tk AS (
  SELECT doc_id, table_idx, no, CASE WHEN nama IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nama END AS nama, CASE WHEN kegiatan_usaha IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE kegiatan_usaha END AS kegiatan_usaha, CASE WHEN lokasi IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lokasi END AS lokasi,
         CASE WHEN tahun_komersil IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tahun_komersil END AS y, CASE WHEN status_operasi IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE status_operasi END AS status_operasi, CASE WHEN jumlah_aset IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE jumlah_aset END AS a,
         CASE WHEN satuan IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE satuan END AS satuan, CASE WHEN mata_uang IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE mata_uang END AS mata_uang, CASE WHEN persentase IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE persentase END AS p FROM er
), ty AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(y, '\.0$', ''), '-?[0-9]+') THEN TRY_CAST(regexp_replace(y, '\.0$', '') AS INTEGER) END AS tahun_komersil,
    CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS jumlah_aset,
    CASE WHEN regexp_full_match(p, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(p AS DECIMAL(5,2)) END AS persentase
  FROM tk
), typed AS (
  SELECT *, CASE WHEN y IS NOT NULL AND tahun_komersil IS NULL THEN 'bad_year'
                 WHEN a IS NOT NULL AND jumlah_aset IS NULL THEN 'bad_amount'
                 WHEN p IS NOT NULL AND persentase IS NULL THEN 'bad_percent' END AS reject_reason FROM ty
), recs_ok AS (
  SELECT doc_id, table_idx, no, nama, kegiatan_usaha, lokasi, tahun_komersil, status_operasi, jumlah_aset,
         satuan, mata_uang, persentase,
         regexp_extract(doc_id, '^FS-([0-9]{4}-[IV]+)-(.+)\.pdf$', 1) AS period,
         regexp_extract(doc_id, '^FS-([0-9]{4}-[IV]+)-(.+)\.pdf$', 2) AS issuer
  FROM typed WHERE reject_reason IS NULL
)
SELECT doc_id, reason, n_tables, CAST(max_width AS INTEGER) AS max_width FROM rej WHERE reason IS NOT NULL
