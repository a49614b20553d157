-- Landed logs of each pending pool's address, family topic and block range (with the range).
SELECT l.*, r.from_block, r.to_block, CAST(l.blockNumber AS BIGINT) AS block
FROM swap_logs l
JOIN ({pending_ranges}) r ON r.chain = l.chain AND r.pool_address = lower(l.address)
WHERE NOT r.caught_up AND len(l.topics) > 0
  AND lower(l.topics[1]) = CASE WHEN r.protocol = 'uniswap_v2'
                                THEN '0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822'
                                ELSE '0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67' END
  AND CAST(l.blockNumber AS BIGINT) BETWEEN r.from_block AND r.to_block
