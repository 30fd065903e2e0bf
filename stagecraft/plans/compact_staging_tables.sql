SELECT 'tweet_data' AS table_name, (SELECT count(*) FROM tweet_data) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM tweet_data)) AS rows_after
UNION ALL SELECT 'warehouse_temperature', (SELECT count(*) FROM warehouse_temperature),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM warehouse_temperature))
UNION ALL SELECT 'financial_statement', (SELECT count(*) FROM financial_statement),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM financial_statement))
