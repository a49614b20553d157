WITH a AS (SELECT *, CASE WHEN volume_quote_stable IS NULL OR isnan(volume_quote_stable) THEN 0.0 ELSE volume_quote_stable END AS vol,
                  count(*) OVER c AS peer_count,
                  CAST(max(CASE WHEN direction = '0_to_1' THEN 1 ELSE 0 END) OVER c = 1
                       AND max(CASE WHEN direction = '1_to_0' THEN 1 ELSE 0 END) OVER c = 1 AS INTEGER) AS has_reverse_peer
           FROM ({annotated_eval}) WINDOW c AS (PARTITION BY chain, tx_hash, pool_address, trader))
SELECT chain, tx_hash, pool_address, trader, direction, block_number, log_index, amount_sold, amount_bought,
       vol AS volume_quote_stable, ln(1 + greatest(vol, 0.0)) AS log1p_volume, least(amount_sold, amount_bought) AS min_amount,
       CAST(coalesce(quote_is_stable, false) AS INTEGER) AS quote_is_stable,
       CAST(coalesce(direction = '0_to_1', false) AS INTEGER) AS dir_0_to_1,
       CAST(coalesce(direction = '1_to_0', false) AS INTEGER) AS dir_1_to_0,
       peer_count, has_reverse_peer, same_tx_swap_count, same_block_pool_swap_count, same_block_pool_tx_count,
       CAST(NOT is_clean AS INTEGER) AS is_noisy, CAST(is_orderflow_interesting AS INTEGER) AS is_orderflow_interesting,
       CAST(is_clean AS INTEGER) AS is_clean, CAST(is_dust AS INTEGER) AS is_dust, CAST(is_self_churn AS INTEGER) AS is_self_churn
FROM a
