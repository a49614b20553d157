-- Exported trades with the ten labels (strict self-churn, NULL blocks grouped, no sandwich without a block).
WITH w AS (
  SELECT *,
    coalesce(quote_is_stable AND volume_quote_stable IS NOT NULL AND NOT isnan(volume_quote_stable)
             AND volume_quote_stable < 1.0, false)
      OR coalesce(amount_sold < 1e-6 AND amount_bought < 1e-6, false) AS is_dust,
    count(*) OVER c AS churn_n,
    max(CASE WHEN direction = '0_to_1' THEN 1 ELSE 0 END) OVER c AS has_a,
    max(CASE WHEN direction = '1_to_0' THEN 1 ELSE 0 END) OVER c AS has_b,
    count(*) OVER (PARTITION BY chain, tx_hash) AS same_tx_swap_count,
    count(*) OVER (PARTITION BY chain, block_number, pool_address) AS same_block_pool_swap_count,
    count(DISTINCT tx_hash) OVER (PARTITION BY chain, block_number, pool_address) AS same_block_pool_tx_count,
    lag(direction) OVER bp AS prev_dir, lead(direction) OVER bp AS next_dir
  FROM eval_trades
  WINDOW c AS (PARTITION BY chain, tx_hash, pool_address, trader),
         bp AS (PARTITION BY chain, block_number, pool_address ORDER BY coalesce(log_index, 0), tx_hash)
),
m AS (
  SELECT *, block_number IS NOT NULL AND coalesce(direction IN ('0_to_1', '1_to_0')
            AND prev_dir IN ('0_to_1', '1_to_0') AND prev_dir = next_dir AND prev_dir <> direction, false) AS is_middle
  FROM w
),
f AS (
  SELECT *,
    coalesce(churn_n >= 2 AND has_a = 1 AND has_b = 1 AND direction IN ('0_to_1', '1_to_0'), false) AS is_self_churn,
    same_tx_swap_count >= 2 AS is_multi_swap_tx,
    same_block_pool_swap_count >= 2 AND same_block_pool_tx_count >= 2 AS is_same_block_pool_burst,
    block_number IS NOT NULL AND (is_middle OR coalesce(lag(is_middle) OVER bp, false)
      OR coalesce(lead(is_middle) OVER bp, false)) AS is_potential_sandwich_leg
  FROM m
  WINDOW bp AS (PARTITION BY chain, block_number, pool_address ORDER BY coalesce(log_index, 0), tx_hash)
)
SELECT chain, tx_hash, pool_address, trader, direction, amount_sold, amount_bought, volume_quote_stable,
       quote_is_stable, block_number, log_index, fee_recipient,
       is_dust, is_self_churn, NOT is_dust AND NOT is_self_churn AS is_clean, same_tx_swap_count, is_multi_swap_tx,
       same_block_pool_swap_count, same_block_pool_tx_count, is_same_block_pool_burst, is_potential_sandwich_leg,
       is_multi_swap_tx OR is_same_block_pool_burst OR is_potential_sandwich_leg OR is_self_churn
         AS is_orderflow_interesting
FROM f
