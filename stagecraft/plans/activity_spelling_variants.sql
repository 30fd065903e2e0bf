WITH v AS (
  SELECT replace(kegiatan_usaha, ' ', '') AS activity_key, kegiatan_usaha, count(*) AS n
  FROM financial_statement WHERE kegiatan_usaha IS NOT NULL GROUP BY 1, 2
)
SELECT activity_key, count(*) AS spellings, sum(n) AS rows, arg_min(kegiatan_usaha, (-n, kegiatan_usaha)) AS most_common
FROM v GROUP BY 1 HAVING count(*) >= 2
