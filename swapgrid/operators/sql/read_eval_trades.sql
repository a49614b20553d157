SELECT chain, tx_hash, pool_address, trader, direction, amount_sold, amount_bought, volume_quote_stable,
       quote_is_stable, block_number, log_index, fee_recipient
FROM eval_trades
