WITH c AS (
  SELECT source_file, CASE WHEN regexp_full_match(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})') THEN try_strptime(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 3) || '-' || lpad(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 1), 2, '0') || ' ' || lpad(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 4), 2, '0') || ':' || lpad(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 5), 2, '0'), '%Y-%m-%d %H:%M') END AS nd,
         CAST(try_strptime(regexp_extract(source_file, '^temps-site[^-]*-([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS file_day
  FROM sensor_readings
)
SELECT source_file, CAST(file_day - CAST(nd AS DATE) AS INTEGER) AS days_late, any_value(file_day) AS file_day, count(*) AS readings
FROM c WHERE nd IS NOT NULL AND file_day - CAST(nd AS DATE) >= 1 GROUP BY 1, 2
