WITH f AS ({feature_frame}),
c AS (SELECT is_noisy, count(*) AS n_c FROM f GROUP BY is_noisy),
t AS (SELECT sum(n_c) AS n, CAST(ceil(0.25 * sum(n_c)) AS BIGINT) AS nt FROM c),
e AS (SELECT c.is_noisy, c.n_c, t.nt * c.n_c / t.n AS exact, floor(t.nt * c.n_c / t.n) AS base, t.nt FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY exact - base DESC, is_noisy) AS k,
             nt - sum(base) OVER () AS leftover FROM e),
alloc AS (SELECT is_noisy, n_c, CAST(base + CASE WHEN k <= leftover THEN 1 ELSE 0 END AS BIGINT) AS n_test FROM r)
SELECT is_noisy, 'test' AS split, n_test AS rows FROM alloc
UNION ALL
SELECT is_noisy, 'train' AS split, CAST(n_c - n_test AS BIGINT) AS rows FROM alloc
