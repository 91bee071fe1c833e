SELECT * FROM company_panel_rows ORDER BY cik, tag, ddate LIMIT 20
