-- after common/records.sql
, w AS (
  SELECT d.doc_id, d.table_idx, d.row_idx, d.cells, reason, t1.no AS filled,
         min(d.row_idx) OVER (PARTITION BY d.doc_id, d.table_idx, t1.no) AS start
  FROM d JOIN rej USING (doc_id) LEFT JOIN t1 ON t1.doc_id = d.doc_id AND t1.row_idx = d.row_idx AND d.table_idx = 1
), o AS (
  SELECT w.*, g2.nama, g2.kegiatan_usaha,
         CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN w.table_idx NOT IN (1, 2) THEN 'ignored'
              WHEN w.table_idx = 2 THEN 'record' WHEN filled IS NULL THEN 'orphan' WHEN g2.no IS NULL THEN 'skipped'
              WHEN row_idx = start THEN 'record' ELSE 'continued' END AS outcome
  FROM w LEFT JOIN g2 ON g2.doc_id = w.doc_id AND g2.no = w.filled AND w.table_idx = 1
)
SELECT doc_id, table_idx, row_idx, cells, outcome,
       CASE WHEN outcome IN ('record', 'continued') THEN CASE table_idx WHEN 1 THEN filled ELSE cells[1] END END AS no,
       CASE WHEN outcome IN ('record', 'continued') THEN regexp_replace(regexp_replace(CASE table_idx WHEN 1 THEN nama ELSE cells[2] END, '[\r\n\t]+', ' ', 'g'), '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS nama,
       CASE WHEN outcome IN ('record', 'continued') THEN regexp_replace(regexp_replace(CASE table_idx WHEN 1 THEN kegiatan_usaha ELSE cells[3] END, '[\r\n\t]+', ' ', 'g'), '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS kegiatan_usaha
FROM o
