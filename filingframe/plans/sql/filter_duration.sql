SELECT * FROM num WHERE qtrs IN (0, 4)
