-- The usual filing month of annual reports per company, and the reports filed in other months.
, reports AS (
  SELECT cik, adsh, min(month(try_strptime(filed::VARCHAR, '%Y%m%d'))) AS filing_month
  FROM sub WHERE form = '10-K' AND try_strptime(filed::VARCHAR, '%Y%m%d') IS NOT NULL
  GROUP BY cik, adsh
), usual AS (
  SELECT cik, filing_month AS usual_month FROM reports GROUP BY cik, filing_month
  QUALIFY row_number() OVER (PARTITION BY cik ORDER BY count(*) DESC, filing_month) = 1
)
SELECT cik, any_value(usual_month)::INT AS usual_month, count(*) AS filings,
       coalesce(list(adsh ORDER BY adsh) FILTER (WHERE filing_month <> usual_month), []) AS off_calendar
FROM reports JOIN usual USING (cik) GROUP BY cik
