WITH a AS (SELECT *, CASE WHEN volume_quote_stable IS NULL OR isnan(volume_quote_stable) THEN 0.0 ELSE volume_quote_stable END AS vol
           FROM ({annotated_eval})),
th AS (SELECT * FROM (VALUES (0.1), (0.5), (1.0), (5.0), (10.0)) AS v(threshold)),
relabelled AS (
  SELECT th.threshold, a.vol, a.is_self_churn,
         coalesce(a.quote_is_stable AND a.volume_quote_stable IS NOT NULL AND NOT isnan(a.volume_quote_stable)
                  AND a.volume_quote_stable < th.threshold, false)
           OR coalesce(a.amount_sold < 1e-6 AND a.amount_bought < 1e-6, false) AS dust
  FROM a, th
),
g AS (
  SELECT threshold, count(*) AS n, count(*) FILTER (WHERE NOT dust AND NOT is_self_churn) AS clean_n,
         count(*) FILTER (WHERE dust) AS dust_n, sum(vol) AS total,
         coalesce(sum(CASE WHEN NOT dust AND NOT is_self_churn THEN vol END), 0.0) AS clean_vol
  FROM relabelled GROUP BY threshold
)
SELECT CAST(threshold AS DOUBLE) AS dust_usdc_threshold,
       CASE WHEN n > 0 THEN floor(clean_n / n * 10000 + 0.5) / 10000 ELSE 0.0 END AS clean_rate,
       CASE WHEN n > 0 THEN floor(dust_n / n * 10000 + 0.5) / 10000 ELSE 0.0 END AS dust_rate,
       floor(clean_vol * 1000000 + 0.5) / 1000000 AS clean_volume_quote_stable,
       CASE WHEN total <> 0 THEN floor((total - clean_vol) / total * 10000 + 0.5) / 10000 ELSE 0.0 END AS noise_share_of_volume
FROM g ORDER BY threshold
