-- after common/records.sql
, b AS (
  SELECT doc_id, issuer, period, mata_uang, coalesce(sum(CAST(jumlah_aset AS DECIMAL(38,0)) * CASE satuan WHEN 'RIBUAN' THEN 1000 WHEN 'JUTAAN' THEN 1000000 END), 0) AS assets_base
  FROM recs_ok GROUP BY 1, 2, 3, 4
), q AS (SELECT DISTINCT doc_id, currency, idr_per_unit FROM filing_rates),
i AS (SELECT b.*, CAST(assets_base AS DOUBLE) * CAST(idr_per_unit AS DOUBLE) AS assets_idr
      FROM b LEFT JOIN q ON q.doc_id = b.doc_id AND q.currency = b.mata_uang)
SELECT issuer, period, mata_uang, CAST(assets_base AS DECIMAL(38,0)) AS assets_base, assets_idr,
       CASE WHEN count(*) OVER w = count(assets_idr) OVER w AND sum(assets_idr) OVER w <> 0
            THEN assets_idr / sum(assets_idr) OVER w END AS share
FROM i WINDOW w AS (PARTITION BY doc_id)
