, v AS (
    SELECT cik, tag, ddate, CAST(count(*) AS INTEGER) AS versions,
           arg_min(filed, (filed, adsh, value, sic)) AS first_filed, arg_min(value, (filed, adsh, value, sic)) AS first_value,
           arg_max(filed, (filed, adsh, value, sic)) AS latest_filed, arg_max(value, (filed, adsh, value, sic)) AS latest_value
    FROM distinct_joined GROUP BY cik, tag, ddate
)
SELECT cik, tag, ddate, versions, first_filed, first_value, latest_filed, latest_value,
       CAST(latest_value - first_value AS DECIMAL(29, 4)) AS change
FROM v WHERE versions >= 2 AND first_value <> latest_value
