SELECT cik, year, industry,
       CASE WHEN assets <> 0 THEN CAST(profits AS DOUBLE) / CAST(assets AS DOUBLE) END AS roa,
       CASE WHEN stockholders_equity <> 0 THEN CAST(profits AS DOUBLE) / CAST(stockholders_equity AS DOUBLE) END AS roe,
       CASE WHEN assets <> 0 THEN CAST(stockholders_equity AS DOUBLE) / CAST(assets AS DOUBLE) END AS equity_ratio,
       CASE WHEN assets <> 0 THEN CAST(capital_expenditures AS DOUBLE) / CAST(assets AS DOUBLE) END AS capex_ratio
FROM company_rows
