SELECT d.cik, d.name, d.code AS sic,
       CASE WHEN d.code IS NOT NULL THEN coalesce(ci.industry, 'Other') END AS industry,
       d.countryba, d.stprba, d.filed AS last_filed
FROM (SELECT *, row_number() OVER (PARTITION BY cik ORDER BY filed DESC, accepted DESC, adsh DESC) AS rn
      FROM sub_coded) d
LEFT JOIN code_industry ci ON ci.code = d.code
WHERE d.rn = 1
