SELECT f.sic AS code, count(DISTINCT f.adsh) AS filings, count(DISTINCT f.cik) AS companies
FROM clean_filing_rows f JOIN code_industry ci ON ci.code = f.sic
WHERE ci.industry = 'Other' GROUP BY f.sic
