SELECT sic, code FROM filing_codes
