SELECT cik, tag, ddate, count(*) FILTER (WHERE qtrs = 0) AS instant_rows,
       count(*) FILTER (WHERE qtrs = 4) AS duration_rows
FROM joined_rows GROUP BY cik, tag, ddate
HAVING count(*) FILTER (WHERE qtrs = 0) > 0 AND count(*) FILTER (WHERE qtrs = 4) > 0
