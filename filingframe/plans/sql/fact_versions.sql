SELECT cik, tag, ddate,
       CAST(row_number() OVER (PARTITION BY cik, tag, ddate ORDER BY filed, adsh, value, sic) AS INTEGER) AS version_no,
       CAST(count(*) OVER (PARTITION BY cik, tag, ddate) AS INTEGER) AS versions,
       adsh, filed, value
FROM distinct_joined
