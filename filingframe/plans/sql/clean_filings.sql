SELECT * FROM clean_filing_rows
