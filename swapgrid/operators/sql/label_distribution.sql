SELECT trades, dust, self_churn, clean, orderflow_interesting, potential_sandwich_leg,
       CASE WHEN trades > 0 THEN floor(dust / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS dust_rate,
       CASE WHEN trades > 0 THEN floor(self_churn / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS self_churn_rate,
       CASE WHEN trades > 0 THEN floor(clean / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS clean_rate,
       CASE WHEN trades > 0 THEN floor(orderflow_interesting / trades * 10000 + 0.5) / 10000 ELSE 0.0 END AS interesting_rate
FROM (
  SELECT CAST(count(*) AS BIGINT) AS trades, CAST(count(*) FILTER (WHERE is_dust) AS BIGINT) AS dust,
         CAST(count(*) FILTER (WHERE is_self_churn) AS BIGINT) AS self_churn,
         CAST(count(*) FILTER (WHERE is_clean) AS BIGINT) AS clean,
         CAST(count(*) FILTER (WHERE is_orderflow_interesting) AS BIGINT) AS orderflow_interesting,
         CAST(count(*) FILTER (WHERE is_potential_sandwich_leg) AS BIGINT) AS potential_sandwich_leg
  FROM ({annotated_eval})
)
