-- after common/readings.sql
, h AS (
  SELECT lower(regexp_replace(room_id, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS room, in_out,
         date_trunc('hour', noted_date) AS hour, avg(temp) AS temp
  FROM r WHERE room_id IS NOT NULL AND in_out IN ('In', 'Out') AND temp BETWEEN -40 AND 60 GROUP BY 1, 2, 3
), n AS (
  SELECT *, lead(hour) OVER w AS next_hour, lead(temp) OVER w AS next_temp
  FROM h WINDOW w AS (PARTITION BY room, in_out ORDER BY hour)
), f AS (
  SELECT *, unnest(generate_series(0, coalesce(date_diff('hour', hour, next_hour), 1) - 1)) AS k FROM n
)
SELECT room, in_out, hour + to_hours(CAST(k AS INTEGER)) AS hour,
       CASE WHEN k = 0 THEN temp ELSE temp + (next_temp - temp) * k / date_diff('hour', hour, next_hour) END AS temp,
       k = 0 AS measured
FROM f
