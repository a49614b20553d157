SELECT chain, pool_address, max(last_block) AS last_block FROM (
  SELECT chain, pool_address, last_block FROM checkpoints
  UNION ALL
  SELECT chain, pool_address, to_block FROM ({pending_ranges}) WHERE NOT caught_up
) GROUP BY chain, pool_address
