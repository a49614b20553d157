SELECT chain, protocol, pool, pool_address, CAST(block_number AS VARCHAR) AS block_number, tx_hash, log_index, trader,
       volume_quote_stable, price_token1_per_token0, fee_tier,
       CASE WHEN is_multi_swap_tx THEN 1 ELSE 0 END AS multi_swap,
       CASE WHEN is_same_block_pool_burst THEN 1 ELSE 0 END AS burst,
       CASE WHEN is_potential_sandwich_leg THEN 1 ELSE 0 END AS sandwich_proxy,
       coalesce(fee_recipient, '') AS fee_recipient, direction
FROM (SELECT *, block_number AS trades_block FROM trades) WHERE is_orderflow_interesting
ORDER BY chain ASC NULLS FIRST, trades_block DESC NULLS LAST, log_index ASC NULLS FIRST, tx_hash ASC NULLS FIRST
