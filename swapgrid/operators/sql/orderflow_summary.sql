WITH a AS (SELECT *, CASE WHEN volume_quote_stable IS NULL OR isnan(volume_quote_stable) THEN 0.0 ELSE volume_quote_stable END AS vol
           FROM ({annotated_eval})),
g AS (
  SELECT CAST(count(*) AS BIGINT) AS trades,
         count(*) FILTER (WHERE is_dust) AS k_dust, count(*) FILTER (WHERE is_self_churn) AS k_churn,
         count(*) FILTER (WHERE is_clean) AS k_clean, count(*) FILTER (WHERE is_multi_swap_tx) AS k_multi,
         count(*) FILTER (WHERE is_same_block_pool_burst) AS k_burst,
         count(*) FILTER (WHERE is_potential_sandwich_leg) AS k_sand,
         count(*) FILTER (WHERE is_orderflow_interesting) AS k_int,
         coalesce(sum(vol), 0.0) AS t, coalesce(sum(vol) FILTER (WHERE is_clean), 0.0) AS c,
         coalesce(sum(vol) FILTER (WHERE is_orderflow_interesting), 0.0) AS i,
         coalesce(sum(vol) FILTER (WHERE is_potential_sandwich_leg), 0.0) AS s
  FROM a
)
SELECT trades,
  CASE WHEN trades > 0 THEN floor(k_dust / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS dust_rate,
  CASE WHEN trades > 0 THEN floor(k_churn / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS self_churn_rate,
  CASE WHEN trades > 0 THEN floor(k_clean / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS clean_rate,
  CASE WHEN trades > 0 THEN floor(k_multi / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS multi_swap_rate,
  CASE WHEN trades > 0 THEN floor(k_burst / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS burst_rate,
  CASE WHEN trades > 0 THEN floor(k_sand / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS sandwich_rate,
  CASE WHEN trades > 0 THEN floor(k_int / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS interesting_rate,
  floor(t * 10000 + 0.5) / 10000 AS total_volume, floor(c * 10000 + 0.5) / 10000 AS clean_volume,
  floor(i * 10000 + 0.5) / 10000 AS interesting_volume, floor(s * 10000 + 0.5) / 10000 AS sandwich_volume,
  CASE WHEN t <> 0 THEN floor(i / t * 10000 + 0.5) / 10000 ELSE 0.0 END AS interesting_share_of_volume,
  CASE WHEN t <> 0 THEN floor(c / t * 10000 + 0.5) / 10000 ELSE 0.0 END AS clean_share_of_volume
FROM g
