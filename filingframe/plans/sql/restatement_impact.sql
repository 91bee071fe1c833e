, v AS (
    SELECT cik, tag, ddate,
           arg_min(value, (filed, adsh, value, sic)) AS first_value, arg_min(sic, (filed, adsh, value, sic)) AS first_sic,
           arg_max(value, (filed, adsh, value, sic)) AS latest_value, arg_max(sic, (filed, adsh, value, sic)) AS latest_sic
    FROM distinct_joined GROUP BY cik, tag, ddate
), firsts AS (
    SELECT substr(CAST(v.ddate AS VARCHAR), 1, 4) AS year, coalesce(ci.industry, 'Other') AS industry, m.metric,
           sum(v.first_value) AS first_value
    FROM v JOIN metric_labels m ON m.tag = v.tag LEFT JOIN code_industry ci ON ci.code = v.first_sic
    GROUP BY 1, 2, 3
), latests AS (
    SELECT substr(CAST(v.ddate AS VARCHAR), 1, 4) AS year, coalesce(ci.industry, 'Other') AS industry, m.metric,
           sum(v.latest_value) AS latest_value
    FROM v JOIN metric_labels m ON m.tag = v.tag LEFT JOIN code_industry ci ON ci.code = v.latest_sic
    GROUP BY 1, 2, 3
)
SELECT coalesce(f.year, l.year) AS year, coalesce(f.industry, l.industry) AS industry,
       coalesce(f.metric, l.metric) AS metric,
       CAST(f.first_value AS DECIMAL(38, 4)) AS first_value, CAST(l.latest_value AS DECIMAL(38, 4)) AS latest_value,
       CAST(coalesce(l.latest_value, 0) - coalesce(f.first_value, 0) AS DECIMAL(38, 4)) AS difference
FROM firsts f FULL OUTER JOIN latests l ON f.year = l.year AND f.industry = l.industry AND f.metric = l.metric
