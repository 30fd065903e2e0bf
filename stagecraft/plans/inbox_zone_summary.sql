WITH z AS (SELECT modified_at, size_bytes,
  CASE WHEN length(path) - length(replace(path, '/', '')) = 1 THEN
    CASE WHEN suffix(file_name, '.txt') THEN 'txt' WHEN suffix(file_name, '.csv') THEN 'csv'
         WHEN suffix(file_name, '.pdf') THEN 'pdf' END END AS zone
FROM inbox_files)
SELECT CAST(modified_at AS DATE) AS arrival_date, coalesce(zone, 'ignored') AS zone, count(*) AS files,
       sum(size_bytes) AS bytes, count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM z GROUP BY 1, 2
