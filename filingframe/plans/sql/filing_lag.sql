, lags AS (
    SELECT form, CAST(filed // 10000 AS INTEGER) AS filed_year,
           date_diff('day', CAST(try_strptime(CAST(period AS VARCHAR), '%Y%m%d') AS DATE),
                            CAST(try_strptime(CAST(filed AS VARCHAR), '%Y%m%d') AS DATE)) AS lag_days
    FROM (SELECT DISTINCT * FROM sub)
)
SELECT form, filed_year, count(*) AS filings, avg(lag_days) AS mean_lag, CAST(max(lag_days) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE lag_days > 90) AS over_90
FROM lags WHERE lag_days IS NOT NULL GROUP BY form, filed_year
