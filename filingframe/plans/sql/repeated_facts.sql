SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, quarter, count(*) AS copies
FROM num GROUP BY ALL HAVING count(*) >= 2
