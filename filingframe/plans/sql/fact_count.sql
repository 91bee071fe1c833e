SELECT count(*) AS row_count FROM company_panel_rows
