, annual AS (
    SELECT DISTINCT f.cik, f.adsh, f.filed, f.sic, coalesce(ci.industry, 'Other') AS industry
    FROM clean_filing_rows f LEFT JOIN code_industry ci ON ci.code = f.sic
), flagged AS (
    SELECT *, CASE WHEN lag(industry) OVER w IS NOT DISTINCT FROM industry THEN 0 ELSE 1 END AS new_run
    FROM annual WINDOW w AS (PARTITION BY cik ORDER BY filed, adsh)
), runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY cik ORDER BY filed, adsh ROWS UNBOUNDED PRECEDING) AS run_id FROM flagged
), grouped AS (
    SELECT cik, run_id, any_value(industry) AS industry, arg_min(filed, (filed, adsh)) AS valid_from, count(*) AS filings
    FROM runs GROUP BY cik, run_id
)
SELECT cik, industry, valid_from, lead(valid_from) OVER (PARTITION BY cik ORDER BY run_id) AS valid_to, filings
FROM grouped
