SELECT chain, tx_hash, pool_address, trader, direction, block_number, log_index,
       count(*) OVER c AS peer_count,
       CAST(max(CASE WHEN direction = '0_to_1' THEN 1 ELSE 0 END) OVER c = 1
            AND max(CASE WHEN direction = '1_to_0' THEN 1 ELSE 0 END) OVER c = 1 AS INTEGER) AS has_reverse_peer
FROM eval_trades WINDOW c AS (PARTITION BY chain, tx_hash, pool_address, trader)
