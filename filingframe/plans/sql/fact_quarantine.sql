, keyed AS (
    SELECT n.*, EXISTS (SELECT 1 FROM sub s WHERE s.quarter = n.quarter AND s.adsh = n.adsh) AS has_filing FROM num n
), reasons AS (
    SELECT quarter, adsh, tag, ddate, qtrs, uom, value,
           CASE WHEN value IS NULL THEN 'no_value'
                WHEN try_strptime(CAST(ddate AS VARCHAR), '%Y%m%d') IS NULL THEN 'bad_date'
                WHEN NOT coalesce(starts_with(version, 'us-gaap'), false) THEN 'not_usgaap'
                WHEN segments IS NOT NULL THEN 'segment'
                WHEN coreg IS NOT NULL THEN 'coregistrant'
                WHEN NOT coalesce(uom = 'USD', false) THEN 'unit'
                WHEN NOT coalesce(qtrs IN (0, 4), false) THEN 'duration'
                WHEN NOT has_filing THEN 'no_filing' END AS reason
    FROM keyed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
