SELECT quarter, form, count(DISTINCT adsh) AS filings, count(DISTINCT cik) AS companies, count(*) AS row_count
FROM sub GROUP BY quarter, form
