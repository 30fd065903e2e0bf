WITH g AS (
  SELECT source_file, id, room_id, noted_date, temp, in_out, count(*) AS n FROM sensor_readings GROUP BY ALL
), f AS (
  SELECT source_file, sum(n) AS rows,
         list((id, room_id, noted_date, temp, in_out, n) ORDER BY id NULLS FIRST, room_id NULLS FIRST,
              noted_date NULLS FIRST, temp NULLS FIRST, in_out NULLS FIRST, n) AS content
  FROM g GROUP BY source_file
)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.rows FROM f a JOIN f b
ON a.rows = b.rows AND a.content IS NOT DISTINCT FROM b.content AND a.source_file < b.source_file
