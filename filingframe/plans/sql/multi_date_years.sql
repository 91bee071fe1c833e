SELECT cik, tag, substr(CAST(ddate AS VARCHAR), 1, 4) AS year, count(DISTINCT ddate) AS dates,
       CAST(sum(value) AS DECIMAL(38, 4)) AS total
FROM latest_rows GROUP BY 1, 2, 3 HAVING count(DISTINCT ddate) >= 2
