SELECT c.year, c.industry, c.metric, p.value AS prev_value, c.value,
       CAST(c.value - p.value AS DECIMAL(38, 4)) AS change,
       CASE WHEN p.value <> 0 THEN CAST(c.value - p.value AS DOUBLE) / abs(CAST(p.value AS DOUBLE)) END AS growth
FROM industry_totals c JOIN industry_totals p
  ON p.industry = c.industry AND p.metric = c.metric
 AND regexp_matches(c.year, '^[0-9]{4}$') AND regexp_matches(p.year, '^[0-9]{4}$')
 AND CAST(p.year AS INTEGER) = CAST(c.year AS INTEGER) - 1
