SELECT replace(kegiatan_usaha, ' ', '') AS activity, mata_uang, count(*) AS subsidiaries,
  CAST(coalesce(sum(CAST(jumlah_aset AS DECIMAL(38,0)) * CASE satuan WHEN 'RIBUAN' THEN 1000 WHEN 'JUTAAN' THEN 1000000 END), 0) AS DECIMAL(38,0)) AS assets_base, CAST(avg(persentase) AS DOUBLE) AS avg_pct
FROM financial_statement GROUP BY 1, 2
