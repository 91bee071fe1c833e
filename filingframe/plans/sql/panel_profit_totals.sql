SELECT year, industry, CAST(sum(value) AS DECIMAL(38, 4)) AS value, 'profit' AS metric
FROM company_panel_rows WHERE tag = 'NetIncomeLoss' GROUP BY year, industry
