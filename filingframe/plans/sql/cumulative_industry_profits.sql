SELECT year, industry, value,
       CAST(sum(value) OVER (PARTITION BY industry ORDER BY CAST(year AS INTEGER)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 4)) AS cumulative
FROM industry_totals WHERE metric = 'profits'
