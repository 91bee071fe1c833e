SELECT 'industry' AS rollup_level, year, industry, metric, value FROM industry_totals
UNION ALL
SELECT 'year', year, NULL, metric, CAST(sum(value) AS DECIMAL(38, 4)) FROM industry_totals GROUP BY year, metric
UNION ALL
SELECT 'all', NULL, NULL, metric, CAST(sum(value) AS DECIMAL(38, 4)) FROM industry_totals GROUP BY metric
