SELECT chain, protocol, pool, pool_address, CAST(block_number AS VARCHAR) AS block_number, tx_hash, log_index, trader,
       volume_quote_stable, price_token1_per_token0, fee_tier, is_clean, is_multi_swap_tx, is_same_block_pool_burst,
       is_potential_sandwich_leg, is_orderflow_interesting, direction, coalesce(fee_recipient, '') AS fee_recipient
FROM (SELECT *, block_number AS trades_block FROM trades) WHERE is_orderflow_interesting
ORDER BY chain ASC NULLS FIRST, trades_block DESC NULLS LAST, log_index DESC NULLS LAST, tx_hash ASC NULLS FIRST
