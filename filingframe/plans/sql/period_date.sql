SELECT DISTINCT ddate, substr(CAST(ddate AS VARCHAR), 1, 4) AS year,
       CAST(try_strptime(CAST(ddate AS VARCHAR), '%Y%m%d') AS DATE) AS period_date
FROM num
