, annual AS (
    SELECT DISTINCT f.cik, f.adsh, f.filed, f.sic, coalesce(ci.industry, 'Other') AS industry
    FROM clean_filing_rows f LEFT JOIN code_industry ci ON ci.code = f.sic
), ordered AS (
    SELECT *, lag(adsh) OVER w AS prev_adsh, lag(sic) OVER w AS old_sic, lag(industry) OVER w AS old_industry
    FROM annual WINDOW w AS (PARTITION BY cik ORDER BY filed, adsh)
)
SELECT cik, prev_adsh, adsh, filed, old_sic, sic AS new_sic, old_industry, industry AS new_industry
FROM ordered WHERE prev_adsh IS NOT NULL AND sic <> old_sic
