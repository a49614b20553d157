SELECT chain, chain_id, protocol, pool_address, block_number, log_index, tx_hash, trader, sender,
       token0_symbol, token1_symbol, token0_decimals, token1_decimals, amount0_raw, amount1_raw,
       token_sold, token_bought, amount_sold_raw, amount_bought_raw, sold_decimals, bought_decimals,
       direction, quote_token, quote_is_stable, fee_tier, pool, ingested_date
FROM raw_swaps
