, held AS (
    SELECT adsh, ddate, qtrs, tag, min(value) AS value FROM clean_fact_rows
    GROUP BY adsh, ddate, qtrs, tag HAVING min(value) = max(value) AND min(value) <> 0
)
SELECT t.tag AS total, a.tag AS part_a, b.tag AS part_b, count(*) AS statements, count(*) FILTER (t.value = a.value + b.value) AS sums
FROM held t JOIN held a USING (adsh, ddate, qtrs) JOIN held b USING (adsh, ddate, qtrs)
WHERE a.tag < b.tag AND t.tag <> a.tag AND t.tag <> b.tag
GROUP BY t.tag, a.tag, b.tag HAVING 2 * count(*) FILTER (t.value = a.value + b.value) > count(*)
