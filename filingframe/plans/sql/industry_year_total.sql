SELECT year, industry, value, 'profits' AS metric FROM industry_totals WHERE metric = 'profits'
