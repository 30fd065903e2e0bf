-- after common/readings.sql
, arrived AS (
  SELECT file_name, CAST(min(modified_at) AS DATE) AS known_on FROM inbox_files
  WHERE length(path) - length(replace(path, '/', '')) = 1 AND file_name LIKE '%.csv' GROUP BY 1
), k AS (
  SELECT id, room_id, noted_date, temp, in_out, min(known_on) AS known_on
  FROM t JOIN arrived ON source_file = file_name
  WHERE noted_date IS NOT NULL AND temp IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), d AS (
  SELECT room_id, CAST(noted_date AS DATE) AS day, known_on, count(*) AS new_readings, sum(temp) AS total
  FROM k GROUP BY 1, 2, 3
)
SELECT room_id, day, known_on, new_readings, CAST(sum(new_readings) OVER w AS BIGINT) AS readings,
       sum(total) OVER w / sum(new_readings) OVER w AS avg_temp
FROM d WINDOW w AS (PARTITION BY room_id, day ORDER BY known_on)
