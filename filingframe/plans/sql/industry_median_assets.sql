SELECT year, industry, count(*) AS companies, median(CAST(assets AS DOUBLE)) AS median_assets,
       min(assets) AS min_assets, max(assets) AS max_assets
FROM company_rows WHERE assets IS NOT NULL GROUP BY year, industry
