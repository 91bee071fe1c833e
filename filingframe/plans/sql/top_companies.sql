SELECT year, industry, asset_rank, cik, assets FROM (
    SELECT year, industry, cik, assets,
           CAST(row_number() OVER (PARTITION BY year, industry ORDER BY assets DESC, cik ASC) AS INTEGER) AS asset_rank
    FROM company_rows WHERE assets IS NOT NULL)
WHERE asset_rank <= 10
