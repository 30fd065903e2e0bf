WITH f AS (
  SELECT source_file, list(line ORDER BY line_no) AS lines, list(line_no ORDER BY line_no) AS nos, count(*) AS n
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM tweet_lines) GROUP BY source_file
)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.n AS line_count
FROM f a JOIN f b ON a.lines = b.lines AND a.nos = b.nos AND a.source_file < b.source_file
