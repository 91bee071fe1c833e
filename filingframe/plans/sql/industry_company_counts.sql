SELECT year, industry, metric, count(DISTINCT cik) AS companies, count(*) AS facts
FROM labelled_rows GROUP BY year, industry, metric
