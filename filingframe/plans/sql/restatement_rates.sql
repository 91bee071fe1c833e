, v AS (
    SELECT cik, tag, ddate, count(*) AS versions,
           arg_min(value, (filed, adsh, value, sic)) AS first_value,
           arg_max(value, (filed, adsh, value, sic)) AS latest_value,
           arg_max(sic, (filed, adsh, value, sic)) AS latest_sic
    FROM distinct_joined GROUP BY cik, tag, ddate
), k AS (
    SELECT substr(CAST(v.ddate AS VARCHAR), 1, 4) AS year, coalesce(ci.industry, 'Other') AS industry, m.metric,
           v.first_value <> v.latest_value AS restated
    FROM v JOIN metric_labels m ON m.tag = v.tag LEFT JOIN code_industry ci ON ci.code = v.latest_sic
    WHERE v.versions >= 2
)
SELECT year, industry, metric, count(*) AS key_count, count(*) FILTER (WHERE restated) AS restated,
       CAST(count(*) FILTER (WHERE restated) AS DOUBLE) / count(*) AS rate
FROM k GROUP BY year, industry, metric
