SELECT name, chain, protocol, 'unknown_chain' AS problem FROM pools WHERE chain NOT IN (SELECT name FROM chains)
UNION ALL
SELECT name, chain, protocol, 'decimals_out_of_range' FROM pools
WHERE token0_decimals < 0 OR token0_decimals > 18 OR token1_decimals < 0 OR token1_decimals > 18
UNION ALL
SELECT name, chain, protocol, 'unsupported_protocol' FROM pools
WHERE protocol NOT IN ('uniswap_v2', 'uniswap_v3', 'camelot_v3', 'aerodrome_slipstream', 'pharaoh_v3')
