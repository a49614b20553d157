-- Staged swaps: one row per (chain, tx_hash, log_index), highest block then latest write wins.
SELECT chain, CAST(chain_id AS INTEGER) AS chain_id, protocol, lower(pool_address) AS pool_address,
       CAST(block_number AS BIGINT) AS block_number, CAST(log_index AS BIGINT) AS log_index, tx_hash,
       lower(trader) AS trader, lower(sender) AS sender, token0_symbol, token1_symbol,
       CAST(token0_decimals AS INTEGER) AS token0_decimals, CAST(token1_decimals AS INTEGER) AS token1_decimals,
       CASE WHEN regexp_matches(amount0_raw, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(amount0_raw) AS DECIMAL(38,0)) END AS amount0_raw,
       CASE WHEN regexp_matches(amount1_raw, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(amount1_raw) AS DECIMAL(38,0)) END AS amount1_raw,
       token_sold, token_bought,
       CASE WHEN regexp_matches(amount_sold_raw, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(amount_sold_raw) AS DECIMAL(38,0)) END AS amount_sold_raw,
       CASE WHEN regexp_matches(amount_bought_raw, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(amount_bought_raw) AS DECIMAL(38,0)) END AS amount_bought_raw,
       CAST(sold_decimals AS INTEGER) AS sold_decimals, CAST(bought_decimals AS INTEGER) AS bought_decimals,
       direction, quote_token, quote_is_stable,
       CASE WHEN regexp_matches(CAST(fee_tier AS VARCHAR), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(CAST(fee_tier AS VARCHAR)) AS INTEGER) END AS fee_tier
FROM (
  SELECT *, row_number() OVER (PARTITION BY chain, tx_hash, log_index
                               ORDER BY block_number DESC NULLS LAST, ingested_date DESC NULLS LAST) AS rn
  FROM raw_swaps
) WHERE rn = 1
