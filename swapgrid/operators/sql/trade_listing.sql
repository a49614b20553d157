SELECT chain, chain_id, protocol, pool, pool_address, CAST(block_number AS VARCHAR) AS block_number, tx_hash, log_index,
       trader, token_sold, token_bought, amount_sold, amount_bought, amount_sold_raw, amount_bought_raw,
       coalesce(price_token1_per_token0, 0.0) AS price_token1_per_token0, volume_token0, volume_quote_stable,
       is_dust, is_self_churn, is_clean, is_multi_swap_tx, is_same_block_pool_burst, is_potential_sandwich_leg,
       is_orderflow_interesting, coalesce(fee_recipient, '') AS fee_recipient, direction, fee_tier
FROM (SELECT *, block_number AS trades_block FROM trades)
ORDER BY chain ASC NULLS FIRST, trades_block DESC NULLS LAST, log_index DESC NULLS LAST, tx_hash ASC NULLS FIRST
