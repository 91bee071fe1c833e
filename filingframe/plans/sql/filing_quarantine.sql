SELECT quarter, adsh, cik, form, sic, reason FROM (
    SELECT *, CASE WHEN NOT coalesce(prevrpt = 0, false) THEN 'superseded'
                   WHEN NOT coalesce(form = '10-K', false) THEN 'form'
                   WHEN code IS NULL THEN 'no_code' END AS reason
    FROM sub_coded)
WHERE reason IS NOT NULL
