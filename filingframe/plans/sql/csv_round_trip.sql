SELECT year, industry, value, metric FROM industry_totals
