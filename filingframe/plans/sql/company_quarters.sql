-- Values of single quarters, reported or derived from longer periods by subtraction.
, periods AS (
  SELECT cik, tag, ddate, qtrs, value, try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE AS period_end
  FROM num JOIN (SELECT * FROM sub WHERE prevrpt = 0 AND form IN ('10-K', '10-Q')) filing USING (quarter, adsh)
  WHERE version LIKE 'us-gaap%' AND value IS NOT NULL AND segments IS NULL AND coreg IS NULL
    AND uom = 'USD' AND qtrs BETWEEN 1 AND 4 AND try_strptime(ddate::VARCHAR, '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, tag, ddate, qtrs ORDER BY filed DESC, adsh DESC, value DESC) = 1
), steps AS (
  SELECT a.cik, a.tag, a.ddate, a.qtrs, a.value - coalesce(b.value, 0) AS value
  FROM periods a LEFT JOIN periods b ON a.cik = b.cik AND a.tag = b.tag AND b.qtrs = a.qtrs - 1
    AND b.period_end = CASE WHEN a.period_end = last_day(a.period_end)
                            THEN last_day((a.period_end - INTERVAL 3 MONTH)::DATE)
                            ELSE (a.period_end - INTERVAL 3 MONTH)::DATE END
  WHERE a.qtrs = 1 OR b.value IS NOT NULL
)
SELECT cik, tag, ddate, value::DECIMAL(29, 4) AS value,
       CASE WHEN qtrs = 1 THEN 'reported' ELSE 'derived' END AS source
FROM steps QUALIFY row_number() OVER (PARTITION BY cik, tag, ddate ORDER BY qtrs) = 1
