SELECT count(*) AS row_count, count(DISTINCT (cik, tag, ddate)) AS key_count,
       count(*) - count(DISTINCT (cik, tag, ddate)) AS duplicated
FROM company_panel_rows
