, years AS (SELECT DISTINCT cik, fy FROM sub WHERE form = '10-K' AND fy IS NOT NULL),
spans AS (SELECT cik, min(fy) AS lo, max(fy) AS hi FROM years GROUP BY cik)
SELECT s.cik, CAST(g.y AS INTEGER) AS missing_fy
FROM spans s, LATERAL (SELECT unnest(range(s.lo + 1, s.hi)) AS y) g
WHERE NOT EXISTS (SELECT 1 FROM years y WHERE y.cik = s.cik AND y.fy = g.y)
