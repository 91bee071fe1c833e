, cov_companies AS (
    SELECT year, industry, count(DISTINCT cik) AS companies FROM labelled_rows GROUP BY year, industry
), cov_reporting AS (
    SELECT year, industry, metric, count(DISTINCT cik) AS reporting FROM labelled_rows GROUP BY year, industry, metric
)
SELECT c.year, c.industry, m.metric, c.companies, coalesce(r.reporting, 0) AS reporting,
       CAST(coalesce(r.reporting, 0) AS DOUBLE) / c.companies AS coverage
FROM cov_companies c CROSS JOIN metric_labels m
LEFT JOIN cov_reporting r ON r.year = c.year AND r.industry = c.industry AND r.metric = m.metric
