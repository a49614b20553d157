WITH tips AS (SELECT chain, max(CAST(number AS BIGINT)) AS tip FROM block_headers GROUP BY chain),
p AS (
  SELECT p.chain, lower(p.address) AS pool_address, p.protocol,
         t.tip - CASE WHEN c.confirmations IS NULL OR c.confirmations = 0 THEN 12 ELSE c.confirmations END AS to_block
  FROM pools p JOIN chains c ON c.name = p.chain LEFT JOIN tips t ON t.chain = p.chain
  WHERE p.enabled
)
SELECT p.chain, p.pool_address, p.protocol,
       coalesce(k.last_block + 1, greatest(0, p.to_block - 1000 + 1)) AS from_block, p.to_block,
       coalesce(k.last_block + 1, greatest(0, p.to_block - 1000 + 1)) > p.to_block AS caught_up
FROM p LEFT JOIN checkpoints k ON k.chain = p.chain AND k.pool_address = p.pool_address
