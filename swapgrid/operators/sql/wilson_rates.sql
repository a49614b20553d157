WITH g AS (
  SELECT CAST(count(*) AS BIGINT) AS n, count(*) FILTER (WHERE is_clean) AS k_clean,
         count(*) FILTER (WHERE is_orderflow_interesting) AS k_int, count(*) FILTER (WHERE is_dust) AS k_dust
  FROM trades
),
r AS (
  SELECT 'wilson_clean_rate' AS test_name, k_clean AS k, n, 1 AS o FROM g
  UNION ALL SELECT 'wilson_interesting_rate', k_int, n, 2 FROM g
  UNION ALL SELECT 'wilson_dust_rate', k_dust, n, 3 FROM g
),
b AS (
  SELECT *, 1.96 * 1.96 AS z2,
         (k + 1.96 * 1.96 / 2) AS centre,
         1.96 * sqrt(CASE WHEN n > 0 THEN k * (n - k) / n ELSE 0 END + 1.96 * 1.96 / 4) AS half
  FROM r
)
SELECT test_name,
       CASE WHEN n > 0 THEN floor(k / n * 1000000 + 0.5) / 1000000 ELSE 0.0 END AS statistic,
       CAST(NULL AS DOUBLE) AS p_value,
       CASE WHEN n > 0 THEN floor(k / n * 1000000 + 0.5) / 1000000 ELSE 0.0 END AS estimate,
       CASE WHEN n > 0 THEN floor(greatest(0.0, least(1.0, (centre - half) / (n + z2))) * 1000000 + 0.5) / 1000000 ELSE 0.0 END AS ci_low,
       CASE WHEN n > 0 THEN floor(greatest(0.0, least(1.0, (centre + half) / (n + z2))) * 1000000 + 0.5) / 1000000 ELSE 0.0 END AS ci_high,
       n
FROM b ORDER BY o
