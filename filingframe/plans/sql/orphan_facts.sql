, fact_keys AS (SELECT quarter, adsh, count(*) AS facts FROM num GROUP BY quarter, adsh),
orphans AS (
    SELECT f.* FROM fact_keys f
    WHERE NOT EXISTS (SELECT 1 FROM sub s WHERE s.quarter = f.quarter AND s.adsh = f.adsh)
),
elsewhere AS (SELECT adsh, list_sort(list(DISTINCT quarter)) AS qs FROM sub GROUP BY adsh)
SELECT o.quarter, o.adsh, o.facts, coalesce(e.qs, CAST([] AS VARCHAR[])) AS other_quarters
FROM orphans o LEFT JOIN elsewhere e ON e.adsh = o.adsh
