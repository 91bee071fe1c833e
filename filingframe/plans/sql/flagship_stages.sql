-- Shared stages of the flagship job, as common table expressions over the
-- tables num, sub and industry_lines.  Query files append to this list.
range_parsed AS (
    SELECT line_no, text,
           text LIKE '%:' AS is_name,
           CASE WHEN text LIKE '%:' THEN substr(text, 1, length(text) - 1) END AS name,
           TRY_CAST(regexp_extract(text, '^([0-9]+)\s*-\s*([0-9]+)$', 1) AS INTEGER) AS lo,
           TRY_CAST(regexp_extract(text, '^([0-9]+)\s*-\s*([0-9]+)$', 2) AS INTEGER) AS hi
    FROM (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM industry_lines)
    WHERE text <> ''
),
range_owner AS (
    SELECT r.*, n.name AS owner_name
    FROM (SELECT *, max(CASE WHEN is_name THEN line_no END)
                        OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner_line
          FROM range_parsed) r
    JOIN range_parsed n ON n.line_no = r.owner_line
),
range_names AS (
    SELECT name, min(line_no) AS first_line, max(line_no) AS last_line,
           CAST(dense_rank() OVER (ORDER BY min(line_no)) AS INTEGER) AS priority
    FROM range_parsed WHERE is_name GROUP BY name
),
industry_range_rows AS (
    SELECT p.priority, r.owner_name AS industry, r.lo AS sic_lo, r.hi AS sic_hi
    FROM range_owner r JOIN range_names p ON p.name = r.owner_name
    WHERE NOT r.is_name AND r.owner_line = p.last_line AND r.lo <= r.hi
),
filing_codes AS (
    SELECT sic,
           CASE WHEN regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]*)?$')
                 AND regexp_matches(regexp_extract(t, '^[+-]?[0-9]+(\.([0-9]*))?$', 2), '^0*$')
                THEN TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS code
    FROM (SELECT DISTINCT sic, regexp_replace(sic, '^\s+|\s+$', '', 'g') AS t FROM sub WHERE sic IS NOT NULL)
),
code_industry AS (
    SELECT code, coalesce(industry, 'Other') AS industry, priority FROM (
        SELECT c.code, r.industry, r.priority,
               row_number() OVER (PARTITION BY c.code ORDER BY r.priority) AS rn
        FROM (SELECT DISTINCT code FROM filing_codes WHERE code IS NOT NULL) c
        LEFT JOIN industry_range_rows r ON c.code BETWEEN r.sic_lo AND r.sic_hi)
    WHERE rn = 1
),
sub_coded AS (
    SELECT s.*, c.code FROM sub s LEFT JOIN filing_codes c ON c.sic = s.sic
),
clean_fact_rows AS (
    SELECT quarter, adsh, tag, ddate, qtrs, value FROM num
    WHERE starts_with(version, 'us-gaap') AND value IS NOT NULL AND segments IS NULL
      AND coreg IS NULL AND uom = 'USD' AND qtrs IN (0, 4)
),
clean_filing_rows AS (
    SELECT quarter, adsh, cik, code AS sic, filed FROM sub_coded
    WHERE prevrpt = 0 AND form = '10-K' AND code IS NOT NULL
),
metric_labels AS (
    SELECT * FROM (VALUES ('NetIncomeLoss', 'profits'), ('Assets', 'assets'),
                          ('StockholdersEquity', 'stockholders_equity'),
                          ('CapitalExpenditures', 'capital_expenditures')) t(tag, metric)
),
joined_rows AS (
    SELECT f.quarter, f.adsh, f.tag, f.ddate, f.value, s.cik, s.sic, s.filed, f.qtrs
    FROM clean_fact_rows f JOIN clean_filing_rows s ON s.quarter = f.quarter AND s.adsh = f.adsh
    WHERE f.tag IN (SELECT tag FROM metric_labels)
),
latest_rows AS (
    SELECT cik, tag, ddate, adsh, filed, sic, value FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, tag, ddate
                                     ORDER BY filed DESC, adsh DESC, value DESC, sic DESC) AS rn
        FROM joined_rows)
    WHERE rn = 1
),
labelled_rows AS (
    SELECT l.cik, l.tag, l.ddate, l.value, l.sic, substr(CAST(l.ddate AS VARCHAR), 1, 4) AS year,
           coalesce(ci.industry, 'Other') AS industry, m.metric
    FROM latest_rows l JOIN metric_labels m ON m.tag = l.tag
    LEFT JOIN code_industry ci ON ci.code = l.sic
),
industry_totals AS (
    SELECT year, industry, CAST(sum(value) AS DECIMAL(38, 4)) AS value, metric
    FROM labelled_rows GROUP BY year, industry, metric
),
wide_rows AS (
    SELECT year, industry,
           CAST(sum(CASE WHEN metric = 'profits' THEN value END) AS DECIMAL(38, 4)) AS profits,
           CAST(sum(CASE WHEN metric = 'assets' THEN value END) AS DECIMAL(38, 4)) AS assets,
           CAST(sum(CASE WHEN metric = 'stockholders_equity' THEN value END) AS DECIMAL(38, 4)) AS stockholders_equity,
           CAST(sum(CASE WHEN metric = 'capital_expenditures' THEN value END) AS DECIMAL(38, 4)) AS capital_expenditures
    FROM labelled_rows GROUP BY year, industry
),
company_rows AS (
    SELECT cik, year, industry,
           CAST(sum(CASE WHEN metric = 'profits' THEN value END) AS DECIMAL(38, 4)) AS profits,
           CAST(sum(CASE WHEN metric = 'assets' THEN value END) AS DECIMAL(38, 4)) AS assets,
           CAST(sum(CASE WHEN metric = 'stockholders_equity' THEN value END) AS DECIMAL(38, 4)) AS stockholders_equity,
           CAST(sum(CASE WHEN metric = 'capital_expenditures' THEN value END) AS DECIMAL(38, 4)) AS capital_expenditures
    FROM labelled_rows GROUP BY cik, year, industry
),
panel_rows AS (
    SELECT tag, cik, ddate, value, sic FROM (
        SELECT f.tag, f.ddate, f.value, s.cik, s.code AS sic,
               row_number() OVER (PARTITION BY s.cik, f.tag, f.ddate
                                  ORDER BY s.filed DESC, s.adsh DESC, f.value DESC, s.code DESC NULLS LAST) AS rn
        FROM clean_fact_rows f
        JOIN sub_coded s ON s.quarter = f.quarter AND s.adsh = f.adsh AND s.prevrpt = 0 AND s.form = '10-K')
    WHERE rn = 1
),
company_panel_rows AS (
    SELECT p.tag, CASE WHEN p.sic IS NOT NULL THEN coalesce(ci.industry, 'Other') END AS industry,
           p.cik, substr(CAST(p.ddate AS VARCHAR), 1, 4) AS year, p.ddate, p.value
    FROM panel_rows p LEFT JOIN code_industry ci ON ci.code = p.sic
),
distinct_joined AS (
    SELECT DISTINCT quarter, adsh, tag, ddate, value, cik, sic, filed FROM joined_rows
)
