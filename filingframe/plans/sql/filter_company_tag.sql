SELECT * FROM company_panel_rows WHERE cik = 412777 AND tag = 'Assets'
