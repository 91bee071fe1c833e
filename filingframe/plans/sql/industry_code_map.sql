SELECT code, coalesce(industry, 'Other') AS industry, priority FROM (
    SELECT c.code, r.industry, r.priority,
           row_number() OVER (PARTITION BY c.code ORDER BY r.priority) AS rn
    FROM (SELECT CAST(range AS INTEGER) AS code FROM range(0, 10000)) c
    LEFT JOIN industry_range_rows r ON c.code BETWEEN r.sic_lo AND r.sic_hi)
WHERE rn = 1
