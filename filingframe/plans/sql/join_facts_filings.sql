SELECT quarter, adsh, tag, ddate, value, cik, sic, filed FROM joined_rows
