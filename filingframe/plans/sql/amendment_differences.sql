, amended AS (
    SELECT DISTINCT f.adsh, s.cik, f.tag, f.ddate, f.value, s.filed
    FROM clean_fact_rows f JOIN sub s ON s.quarter = f.quarter AND s.adsh = f.adsh AND s.form = '10-K/A'
), originals AS (
    SELECT f.adsh, s.cik, f.tag, f.ddate, f.value, s.filed
    FROM clean_fact_rows f JOIN sub s ON s.quarter = f.quarter AND s.adsh = f.adsh AND s.form = '10-K'
), best AS (
    SELECT a.adsh, a.cik, a.tag, a.ddate, a.value,
           arg_max(o.adsh, (o.filed, o.adsh, o.value)) AS original_adsh,
           arg_max(o.value, (o.filed, o.adsh, o.value)) AS original_value
    FROM amended a JOIN originals o ON o.cik = a.cik AND o.tag = a.tag AND o.ddate = a.ddate AND o.filed <= a.filed
    GROUP BY a.adsh, a.cik, a.tag, a.ddate, a.value
)
SELECT cik, tag, ddate, adsh AS amend_adsh, value AS amend_value, original_adsh, original_value
FROM best WHERE original_value <> value
