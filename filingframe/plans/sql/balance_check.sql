SELECT a.cik, a.ddate, a.value AS assets, l.value AS liabilities_and_equity,
       CAST(a.value - l.value AS DECIMAL(29, 4)) AS difference, a.value = l.value AS balanced
FROM company_panel_rows a JOIN company_panel_rows l
  ON l.cik = a.cik AND l.ddate = a.ddate AND l.tag = 'LiabilitiesAndStockholdersEquity'
WHERE a.tag = 'Assets'
