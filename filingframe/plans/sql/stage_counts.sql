, quarters AS (SELECT quarter FROM num UNION SELECT quarter FROM sub),
stages AS (SELECT * FROM (VALUES ('facts_raw'), ('filings_raw'), ('facts_clean'), ('filings_clean'), ('joined'), ('latest')) t(stage)),
winners AS (
    SELECT l.cik, l.tag, l.ddate, min(j.quarter) AS quarter
    FROM latest_rows l JOIN joined_rows j ON j.cik = l.cik AND j.tag = l.tag AND j.ddate = l.ddate
     AND j.adsh = l.adsh AND j.filed = l.filed AND j.sic = l.sic AND j.value = l.value
    GROUP BY l.cik, l.tag, l.ddate
),
counts AS (
    SELECT quarter, 'facts_raw' AS stage, count(*) AS n FROM num GROUP BY quarter
    UNION ALL SELECT quarter, 'filings_raw', count(*) FROM sub GROUP BY quarter
    UNION ALL SELECT quarter, 'facts_clean', count(*) FROM clean_fact_rows WHERE tag IN (SELECT tag FROM metric_labels) GROUP BY quarter
    UNION ALL SELECT quarter, 'filings_clean', count(*) FROM clean_filing_rows GROUP BY quarter
    UNION ALL SELECT quarter, 'joined', count(*) FROM joined_rows GROUP BY quarter
    UNION ALL SELECT quarter, 'latest', count(*) FROM winners GROUP BY quarter
)
SELECT q.quarter, s.stage, coalesce(c.n, 0) AS row_count
FROM quarters q CROSS JOIN stages s LEFT JOIN counts c ON c.quarter = q.quarter AND c.stage = s.stage
