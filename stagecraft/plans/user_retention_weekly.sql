-- after common/lines.sql
, u AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(f1, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^@', '')) AS author,
         CAST(date_trunc('week', d) AS DATE) AS week
  FROM v WHERE d IS NOT NULL
), c AS (SELECT author, week, min(week) OVER (PARTITION BY author) AS cohort_week FROM u),
a AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active_users FROM c GROUP BY 1, 2),
s AS (SELECT cohort_week, count(DISTINCT author) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, weeks_later, cohort_users, active_users, active_users / cohort_users AS retention
FROM a JOIN s USING (cohort_week)
