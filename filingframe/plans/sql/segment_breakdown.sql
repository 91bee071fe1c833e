, part_rows AS (
    SELECT s.cik, f.tag, f.ddate, split_part(f.segments, '=', 1) AS axis, rtrim(split_part(f.segments, '=', 2), ';') AS member, f.value,
           row_number() OVER (PARTITION BY s.cik, f.tag, f.ddate, split_part(f.segments, '=', 1), rtrim(split_part(f.segments, '=', 2), ';')
                              ORDER BY s.filed DESC, s.adsh DESC, f.value DESC) AS rn
    FROM num f JOIN sub s ON s.quarter = f.quarter AND s.adsh = f.adsh AND s.prevrpt = 0 AND s.form = '10-K'
    WHERE starts_with(f.version, 'us-gaap') AND f.value IS NOT NULL AND f.coreg IS NULL AND f.uom = 'USD' AND f.qtrs IN (0, 4)
      AND length(f.segments) - length(replace(f.segments, '=', '')) = 1 AND f.segments NOT LIKE '=%' AND f.segments NOT LIKE '%=' AND f.segments NOT LIKE '%=;'
      AND (f.segments NOT LIKE '%;%' OR strpos(f.segments, ';') = length(f.segments))
)
SELECT r.cik, r.tag, r.ddate, r.axis, r.member, r.value, p.value AS total,
       CASE WHEN p.value <> 0 THEN CAST(r.value AS DOUBLE) / CAST(p.value AS DOUBLE) END AS share
FROM part_rows r LEFT JOIN company_panel_rows p ON p.cik = r.cik AND p.tag = r.tag AND p.ddate = r.ddate
WHERE r.rn = 1
