SELECT cik, tag, ddate, value, prev_value, next_value FROM (
    SELECT cik, tag, ddate, value,
           lag(value) OVER (PARTITION BY cik, tag ORDER BY ddate) AS prev_value,
           lead(value) OVER (PARTITION BY cik, tag ORDER BY ddate) AS next_value
    FROM company_panel_rows)
WHERE prev_value IS NOT NULL AND next_value IS NOT NULL AND prev_value <> 0 AND next_value <> 0
  AND abs(value) >= 500 * abs(prev_value) AND abs(value) >= 500 * abs(next_value)
