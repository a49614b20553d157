SELECT *, floor(interesting_trades / trade_count * 10000 + 0.5) / 10000 AS interesting_trade_rate,
       CASE WHEN total_volume_quote_stable <> 0
            THEN floor(interesting_volume_quote_stable / total_volume_quote_stable * 10000 + 0.5) / 10000 END
         AS interesting_volume_share
FROM (
  SELECT chain, protocol, CAST(count(*) AS BIGINT) AS trade_count,
         CAST(count(*) FILTER (WHERE is_multi_swap_tx) AS BIGINT) AS multi_swap_trades,
         CAST(count(*) FILTER (WHERE is_same_block_pool_burst) AS BIGINT) AS burst_trades,
         CAST(count(*) FILTER (WHERE is_potential_sandwich_leg) AS BIGINT) AS sandwich_proxy_trades,
         CAST(count(*) FILTER (WHERE is_orderflow_interesting) AS BIGINT) AS interesting_trades,
         CAST(count(*) FILTER (WHERE is_clean) AS BIGINT) AS clean_trades,
         coalesce(sum(volume_quote_stable), 0.0) AS total_volume_quote_stable,
         coalesce(sum(CASE WHEN is_clean THEN volume_quote_stable END), 0.0) AS clean_volume_quote_stable,
         coalesce(sum(CASE WHEN is_orderflow_interesting THEN volume_quote_stable END), 0.0) AS interesting_volume_quote_stable
  FROM trades GROUP BY chain, protocol
)
