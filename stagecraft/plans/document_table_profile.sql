WITH d AS (SELECT DISTINCT ON (doc_id, table_idx, row_idx) * FROM pdf_table_rows), g AS (
  SELECT doc_id, table_idx, min(page) AS page, count(*) AS row_count, CAST(min(len(cells)) AS INTEGER) AS min_cells,
         CAST(max(len(cells)) AS INTEGER) AS max_cells, count(cells[1]) AS numbered_rows FROM d GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY doc_id) AS tables_in_doc FROM g
