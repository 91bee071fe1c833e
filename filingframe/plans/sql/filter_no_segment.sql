SELECT * FROM num WHERE segments IS NULL
