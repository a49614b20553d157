WITH p AS (
  SELECT p.chain, lower(p.address) AS pool_address, p.protocol,
         CASE WHEN p.protocol = 'uniswap_v2' THEN 4 ELSE 5 END AS words,
         CASE WHEN p.protocol = 'uniswap_v2' THEN '0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822'
              ELSE '0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67' END AS topic
  FROM pools p JOIN chains c ON c.name = p.chain WHERE p.enabled
),
m AS (
  SELECT l.chain, p.pool_address, p.protocol, l.transactionHash,
         CASE WHEN coalesce(len(l.topics), 0) < 3 THEN 'missing_topics'
              WHEN coalesce(length(l.data), 0) < 2 + 64 * p.words THEN 'short_data' END AS reason
  FROM swap_logs l JOIN p ON p.chain = l.chain AND p.pool_address = lower(l.address)
  WHERE len(l.topics) > 0 AND lower(l.topics[1]) = p.topic
)
SELECT chain, pool_address, protocol, reason, CAST(count(*) AS BIGINT) AS logs,
       CAST(count(DISTINCT transactionHash) AS BIGINT) AS transactions
FROM m WHERE reason IS NOT NULL GROUP BY ALL
