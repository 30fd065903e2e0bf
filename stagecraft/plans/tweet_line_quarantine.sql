WITH l AS (
  SELECT source_file, line_no, line, regexp_replace(line, '\r\n$', chr(10)) AS t FROM tweet_lines
), p AS (
  SELECT *, regexp_replace(t, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' AS blank, string_split(t, '|') AS parts FROM l
)
SELECT source_file, line_no, CASE WHEN blank THEN 'blank' ELSE 'field_count' END AS reason,
       CAST(CASE WHEN blank THEN 1 ELSE len(parts) END AS INTEGER) AS n_fields, line
FROM p WHERE blank OR len(parts) <> 3
