WITH g AS (
  SELECT source_file, id, room_id, noted_date, temp, in_out, count(*) AS n FROM sensor_readings GROUP BY ALL
)
SELECT source_file, sum(n) AS row_count, sum(n) - count(*) AS repeated_rows,
  sum(n) FILTER (WHERE id IS NULL OR regexp_replace(id, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS null_id,
  sum(n) FILTER (WHERE noted_date IS NOT NULL AND (CASE WHEN regexp_full_match(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})') THEN try_strptime(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 3) || '-' || lpad(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 1), 2, '0') || ' ' || lpad(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 4), 2, '0') || ':' || lpad(regexp_extract(noted_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})', 5), 2, '0'), '%Y-%m-%d %H:%M') END) IS NULL) AS bad_timestamp,
  sum(n) FILTER (WHERE noted_date IS NULL) AS missing_timestamp,
  sum(n) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(CASE WHEN temp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE temp END, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CASE WHEN temp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE temp END, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NULL) AS bad_temp,
  sum(n) FILTER (WHERE in_out IS NULL OR in_out NOT IN ('In', 'Out')) AS other_in_out,
  count(DISTINCT room_id) AS rooms
FROM g GROUP BY source_file
