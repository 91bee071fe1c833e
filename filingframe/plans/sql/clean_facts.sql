SELECT * FROM clean_fact_rows
