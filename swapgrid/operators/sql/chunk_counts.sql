WITH r AS (SELECT * FROM ({pending_ranges}) WHERE NOT caught_up),
chunks AS (SELECT chain, pool_address, to_block, unnest(generate_series(from_block, to_block, 10)) AS chunk_start FROM r),
counts AS (
  SELECT chain, lower(address) AS pool_address, from_block + (block - from_block) // 10 * 10 AS chunk_start, count(*) AS n
  FROM ({swap_logs_ranged}) GROUP BY ALL
),
j AS (
  SELECT c.chain, c.pool_address, c.chunk_start, least(c.chunk_start + 9, c.to_block) AS chunk_end,
         CAST(coalesce(n.n, 0) AS BIGINT) AS swaps
  FROM chunks c LEFT JOIN counts n ON n.chain = c.chain AND n.pool_address = c.pool_address AND n.chunk_start = c.chunk_start
)
SELECT chain, pool_address, CAST(chunk_start AS BIGINT) AS chunk_start, CAST(chunk_end AS BIGINT) AS chunk_end, swaps,
       CAST(sum(swaps) OVER (PARTITION BY chain, pool_address ORDER BY chunk_start) AS BIGINT) AS running_total
FROM j
