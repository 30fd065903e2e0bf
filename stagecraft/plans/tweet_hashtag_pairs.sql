-- after common/lines.sql
, g AS (
  SELECT DISTINCT source_file, line_no, d AS date, lower(unnest(regexp_extract_all(f2, '#([A-Za-z0-9_]+)', 1))) AS tag
  FROM v WHERE d IS NOT NULL
)
SELECT a.date, a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets
FROM g a JOIN g b USING (source_file, line_no) WHERE a.tag < b.tag GROUP BY 1, 2, 3
