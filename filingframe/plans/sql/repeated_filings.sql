SELECT adsh, count(*) AS copies, count(DISTINCT quarter) AS quarters,
       count(DISTINCT (adsh, cik, name, sic, countryba, stprba, form, period, fy, fp, filed, accepted,
                       prevrpt, nciks, quarter)) = 1 AS identical
FROM sub GROUP BY adsh HAVING count(*) > 1
