SELECT chain, protocol, CAST(count(*) AS BIGINT) AS trade_count,
       CAST(count(*) FILTER (WHERE is_clean) AS BIGINT) AS clean_trade_count,
       CAST(count(*) FILTER (WHERE is_dust) AS BIGINT) AS dust_trade_count,
       CAST(count(*) FILTER (WHERE is_self_churn) AS BIGINT) AS self_churn_trade_count,
       sum(volume_quote_stable) AS volume_quote_stable,
       sum(CASE WHEN is_clean THEN volume_quote_stable END) AS clean_volume_quote_stable,
       min(block_number) AS min_block, max(block_number) AS max_block
FROM trades GROUP BY chain, protocol
