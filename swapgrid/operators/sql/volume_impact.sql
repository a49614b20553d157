SELECT floor(t * 1000000 + 0.5) / 1000000 AS total_volume_quote_stable,
       floor(c * 1000000 + 0.5) / 1000000 AS clean_volume_quote_stable,
       floor((t - c) * 1000000 + 0.5) / 1000000 AS noisy_volume_quote_stable,
       CASE WHEN t <> 0 THEN floor((t - c) / t * 10000 + 0.5) / 10000 ELSE 0.0 END AS noise_share_of_volume
FROM (
  SELECT coalesce(sum(CASE WHEN volume_quote_stable IS NULL OR isnan(volume_quote_stable) THEN 0.0 ELSE volume_quote_stable END), 0.0) AS t,
         coalesce(sum(CASE WHEN is_clean AND NOT (volume_quote_stable IS NULL OR isnan(volume_quote_stable)) THEN volume_quote_stable ELSE 0.0 END), 0.0) AS c
  FROM ({annotated_eval})
)
