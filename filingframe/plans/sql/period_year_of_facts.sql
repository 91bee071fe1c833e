SELECT DISTINCT ddate, substr(CAST(ddate AS VARCHAR), 1, 4) AS year FROM num
