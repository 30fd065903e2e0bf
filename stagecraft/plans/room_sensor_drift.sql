-- after common/readings.sql
, h AS (
  SELECT lower(regexp_replace(room_id, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS room, in_out,
         date_trunc('hour', noted_date) AS hour, avg(temp) AS temp
  FROM r WHERE room_id IS NOT NULL AND in_out IN ('In', 'Out') AND temp BETWEEN -40 AND 60 GROUP BY 1, 2, 3
), m AS (
  SELECT *, temp - avg(temp) OVER (PARTITION BY room, in_out) AS centred FROM h
), d AS (
  SELECT a.room, a.in_out, a.hour, any_value(a.temp) - avg(b.temp) AS deviation,
         any_value(a.centred) - avg(b.centred) AS drift
  FROM m a JOIN m b ON a.in_out = b.in_out AND a.hour = b.hour AND a.room <> b.room GROUP BY 1, 2, 3
)
SELECT room, CAST(hour AS DATE) AS day, count(*) AS hours, avg(deviation) AS deviation, avg(drift) AS drift
FROM d GROUP BY 1, 2
