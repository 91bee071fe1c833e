SELECT * FROM wide_rows
