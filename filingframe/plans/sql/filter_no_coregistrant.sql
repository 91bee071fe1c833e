SELECT * FROM num WHERE coreg IS NULL
