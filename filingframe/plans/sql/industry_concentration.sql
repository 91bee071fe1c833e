, shares AS (
    SELECT cik, year, industry,
           CASE WHEN industry_assets <> 0 THEN CAST(assets AS DOUBLE) / CAST(industry_assets AS DOUBLE) END AS share
    FROM (SELECT *, sum(assets) OVER (PARTITION BY year, industry) AS industry_assets
          FROM company_rows WHERE assets IS NOT NULL)
)
SELECT year, industry, count(*) AS companies, sum(share * share) AS hhi, max(share) AS top_share
FROM shares GROUP BY year, industry
