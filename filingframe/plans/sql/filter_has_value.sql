SELECT * FROM num WHERE value IS NOT NULL
