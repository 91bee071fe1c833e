, carried AS (
    SELECT DISTINCT s.adsh, f.tag FROM sub s JOIN num f ON f.quarter = s.quarter AND f.adsh = s.adsh
    WHERE s.form = '10-K' AND starts_with(f.version, 'us-gaap')
), tag_sets AS (
    SELECT adsh, tag AS a, '' AS b FROM carried
    UNION ALL SELECT x.adsh, x.tag, y.tag FROM carried x JOIN carried y ON y.adsh = x.adsh AND x.tag < y.tag
), frequent AS (
    SELECT a, b, count(*) AS n FROM tag_sets GROUP BY a, b HAVING 100 * count(*) >= 10 * (SELECT count(DISTINCT adsh) FROM carried)
), patterns AS (
    SELECT q.a, q.b, c.tag AS expected, q.n, count(*) AS full_n
    FROM frequent q JOIN tag_sets s ON s.a = q.a AND s.b = q.b JOIN carried c ON c.adsh = s.adsh AND c.tag NOT IN (q.a, q.b)
    GROUP BY q.a, q.b, c.tag, q.n HAVING 100 * count(*) >= 95 * q.n
)
SELECT s.adsh, p.expected AS missing_tag, count(*) AS patterns, max(CAST(p.full_n AS DOUBLE) / p.n) AS confidence
FROM patterns p JOIN tag_sets s ON s.a = p.a AND s.b = p.b
ANTI JOIN carried c ON c.adsh = s.adsh AND c.tag = p.expected
GROUP BY s.adsh, p.expected
