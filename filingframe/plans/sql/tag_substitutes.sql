SELECT m.tag, p.tag AS other_tag, count(q.value) AS shared_pairs, count(*) FILTER (q.value = p.value) AS equal_pairs,
       count(*) - count(q.value) AS added_pairs
FROM company_panel_rows p CROSS JOIN metric_labels m
LEFT JOIN company_panel_rows q ON q.cik = p.cik AND q.ddate = p.ddate AND q.tag = m.tag
WHERE p.tag <> m.tag GROUP BY m.tag, p.tag HAVING count(*) FILTER (q.value = p.value) > 0
