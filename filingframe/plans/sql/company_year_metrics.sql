SELECT * FROM company_rows
