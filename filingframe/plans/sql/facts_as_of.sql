SELECT cik, tag, ddate, adsh, filed, sic, value FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, tag, ddate
                                 ORDER BY filed DESC, adsh DESC, value DESC, sic DESC) AS rn
    FROM joined_rows WHERE filed <= 20151231)
WHERE rn = 1
