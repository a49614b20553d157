SELECT chain, protocol, CAST(count(*) AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE is_clean) AS BIGINT) AS clean_trades,
       CAST(count(*) FILTER (WHERE is_dust) AS BIGINT) AS dust_trades,
       CAST(count(*) FILTER (WHERE is_self_churn) AS BIGINT) AS self_churn_trades,
       coalesce(sum(volume_quote_stable), 0.0) AS volume_stable,
       coalesce(sum(CASE WHEN is_clean THEN volume_quote_stable END), 0.0) AS clean_volume_stable
FROM trades GROUP BY chain, protocol
