SELECT cik, year, industry, assets, industry_assets,
       CASE WHEN industry_assets <> 0 THEN CAST(assets AS DOUBLE) / CAST(industry_assets AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(assets) OVER (PARTITION BY year, industry) AS DECIMAL(38, 4)) AS industry_assets
      FROM company_rows WHERE assets IS NOT NULL)
