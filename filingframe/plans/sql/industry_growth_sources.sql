, totals AS (
    SELECT cik, metric, CAST(year AS INTEGER) AS year, industry, sum(value) AS value
    FROM labelled_rows WHERE regexp_matches(year, '^[0-9]{4}$') GROUP BY ALL
), changes AS (
    SELECT n.year, n.industry, n.metric, sum(n.value) AS now FROM totals n GROUP BY ALL
), parts AS (
    SELECT n.year, n.industry, n.metric,
           CASE WHEN b.cik IS NOT NULL THEN 'continuing'
                WHEN EXISTS (SELECT 1 FROM totals x WHERE x.cik = n.cik AND x.metric = n.metric AND x.year = n.year - 1) THEN 'switched'
                ELSE 'entered' END AS part, n.value - coalesce(b.value, 0) AS value
    FROM totals n LEFT JOIN totals b ON b.cik = n.cik AND b.metric = n.metric AND b.industry = n.industry AND b.year = n.year - 1
    UNION ALL
    SELECT b.year + 1, b.industry, b.metric,
           CASE WHEN EXISTS (SELECT 1 FROM totals x WHERE x.cik = b.cik AND x.metric = b.metric AND x.year = b.year + 1) THEN 'switched'
                ELSE 'departed' END, -b.value
    FROM totals b ANTI JOIN totals n ON b.cik = n.cik AND b.metric = n.metric AND b.industry = n.industry AND b.year = n.year - 1
)
SELECT printf('%04d', c.year) AS year, c.industry, c.metric, CAST(c.now - b.now AS DECIMAL(38, 4)) AS change,
       CAST(coalesce(sum(p.value) FILTER (p.part = 'continuing'), 0) AS DECIMAL(38, 4)) AS continuing,
       CAST(coalesce(sum(p.value) FILTER (p.part = 'entered'), 0) AS DECIMAL(38, 4)) AS entered,
       CAST(coalesce(sum(p.value) FILTER (p.part = 'departed'), 0) AS DECIMAL(38, 4)) AS departed,
       CAST(coalesce(sum(p.value) FILTER (p.part = 'switched'), 0) AS DECIMAL(38, 4)) AS switched
FROM changes c JOIN changes b ON b.industry = c.industry AND b.metric = c.metric AND b.year = c.year - 1
JOIN parts p ON p.year = c.year AND p.industry = c.industry AND p.metric = c.metric
GROUP BY c.year, c.industry, c.metric, c.now, b.now
