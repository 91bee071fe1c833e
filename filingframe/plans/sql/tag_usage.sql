SELECT tag, count(*) AS facts, count(DISTINCT adsh) AS filings,
       count(*) FILTER (WHERE version = adsh) AS custom_rows,
       count(*) FILTER (WHERE starts_with(version, 'us-gaap')) AS usgaap_rows
FROM num GROUP BY tag
