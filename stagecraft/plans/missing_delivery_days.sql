WITH d AS (
  SELECT DISTINCT regexp_extract(file_name, p, 1) AS source,
         CAST(try_strptime(regexp_extract(file_name, p, 2), '%Y-%m-%d') AS DATE) AS day
  FROM (SELECT *, CASE WHEN file_name LIKE '%.txt' THEN '^(tweets-[^-]+)-([0-9]{4}-[0-9]{2}-[0-9]{2})-'
                       WHEN file_name LIKE '%.csv' THEN '^(temps-site[0-9]+)-([0-9]{4}-[0-9]{2}-[0-9]{2})-' END AS p
        FROM inbox_files WHERE length(path) - length(replace(path, '/', '')) = 1 AND size_bytes > 0)
  WHERE p IS NOT NULL AND regexp_matches(file_name, p)
), n AS (SELECT *, lead(day) OVER (PARTITION BY source ORDER BY day) AS next_day FROM d WHERE day IS NOT NULL)
SELECT source, day + 1 AS first_day, next_day - 1 AS last_day, CAST(next_day - day - 1 AS INTEGER) AS days
FROM n WHERE next_day - day > 1
