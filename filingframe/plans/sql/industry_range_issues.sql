, kept AS (
    SELECT r.line_no, r.owner_name, r.lo, r.hi FROM range_owner r JOIN range_names p ON p.name = r.owner_name
    WHERE NOT r.is_name AND r.owner_line = p.last_line AND r.lo <= r.hi
)
SELECT 'reversed' AS kind, line_no, CAST(NULL AS INTEGER) AS other_line_no, owner_name AS industry, lo AS sic_lo, hi AS sic_hi
FROM range_owner WHERE NOT is_name AND lo > hi
UNION ALL
SELECT 'repeated_name', r.line_no, p.first_line, r.name, NULL, NULL
FROM range_parsed r JOIN range_names p ON p.name = r.name WHERE r.is_name AND r.line_no <> p.first_line
UNION ALL
SELECT 'discarded', r.line_no, NULL, r.owner_name, r.lo, r.hi
FROM range_owner r JOIN range_names p ON p.name = r.owner_name WHERE NOT r.is_name AND r.owner_line <> p.last_line
UNION ALL
SELECT 'overlap', a.line_no, b.line_no, a.owner_name, a.lo, a.hi
FROM kept a JOIN kept b ON a.line_no < b.line_no AND a.owner_name <> b.owner_name AND a.lo <= b.hi AND b.lo <= a.hi
