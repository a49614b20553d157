SELECT chain, tx_hash, log_index, pool_address, trader, direction, amount_sold, amount_bought, volume_quote_stable,
       block_number, fee_recipient, is_dust, is_self_churn, is_clean, is_multi_swap_tx, is_same_block_pool_burst,
       is_potential_sandwich_leg, is_orderflow_interesting
FROM trades
