, top AS (
    SELECT d.*, max(filed) OVER (PARTITION BY cik, tag, ddate) AS top_filed FROM distinct_joined d
)
SELECT t.cik, t.tag, t.ddate, t.filed, count(*) AS tied_rows, count(DISTINCT t.value) AS tied_values,
       any_value(l.adsh) AS winner_adsh, any_value(l.value) AS winner_value
FROM top t JOIN latest_rows l ON l.cik = t.cik AND l.tag = t.tag AND l.ddate = t.ddate
WHERE t.filed = t.top_filed
GROUP BY t.cik, t.tag, t.ddate, t.filed HAVING count(*) >= 2
