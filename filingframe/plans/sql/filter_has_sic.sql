SELECT * EXCLUDE (code) FROM sub_coded WHERE code IS NOT NULL
