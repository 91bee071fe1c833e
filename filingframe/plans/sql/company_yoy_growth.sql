, yearly AS (
    SELECT cik, tag, year, CAST(sum(value) AS DECIMAL(38, 4)) AS value FROM company_panel_rows GROUP BY cik, tag, year
)
SELECT c.cik, c.tag, c.year, p.value AS prev_value, c.value,
       CAST(c.value - p.value AS DECIMAL(38, 4)) AS change,
       CASE WHEN p.value <> 0 THEN CAST(c.value - p.value AS DOUBLE) / abs(CAST(p.value AS DOUBLE)) END AS growth
FROM yearly c JOIN yearly p ON p.cik = c.cik AND p.tag = c.tag
 AND TRY_CAST(p.year AS INTEGER) = TRY_CAST(c.year AS INTEGER) - 1
