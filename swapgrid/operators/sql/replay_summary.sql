WITH k AS (
  SELECT chain, tx_hash, log_index, count(*) AS rows, count(DISTINCT block_number) AS blocks
  FROM raw_swaps GROUP BY chain, tx_hash, log_index
)
SELECT chain, CAST(sum(rows) AS BIGINT) AS stored_rows, CAST(count(*) AS BIGINT) AS distinct_swaps,
       CAST(sum(rows) - count(*) AS BIGINT) AS redundant_rows,
       CAST(count(*) FILTER (WHERE blocks > 1) AS BIGINT) AS reorg_replayed_swaps
FROM k GROUP BY chain
