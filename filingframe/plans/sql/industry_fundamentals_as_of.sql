, asof_latest AS (
    SELECT cik, tag, ddate, sic, value FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, tag, ddate
                                     ORDER BY filed DESC, adsh DESC, value DESC, sic DESC) AS rn
        FROM joined_rows WHERE filed <= 20151231)
    WHERE rn = 1
)
SELECT substr(CAST(l.ddate AS VARCHAR), 1, 4) AS year, coalesce(ci.industry, 'Other') AS industry,
       CAST(sum(l.value) AS DECIMAL(38, 4)) AS value, m.metric
FROM asof_latest l JOIN metric_labels m ON m.tag = l.tag LEFT JOIN code_industry ci ON ci.code = l.sic
GROUP BY 1, 2, 4
