SELECT CAST(try_strptime(CAST(ddate AS VARCHAR), '%Y%m%d') AS DATE) AS period_date, ddate, value
FROM company_panel_rows WHERE cik = 412777 AND tag = 'Assets'
