SELECT DISTINCT ON (doc_id, table_idx, row_idx) doc_id, table_idx, row_idx, cells FROM pdf_table_rows
QUALIFY dense_rank() OVER (PARTITION BY doc_id, table_idx ORDER BY row_idx) <= 5
