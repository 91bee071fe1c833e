SELECT l.tag, coalesce(ci.industry, 'Other') AS industry, substr(CAST(l.ddate AS VARCHAR), 1, 4) AS year, l.value
FROM latest_rows l LEFT JOIN code_industry ci ON ci.code = l.sic
