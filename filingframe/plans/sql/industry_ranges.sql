SELECT * FROM industry_range_rows
