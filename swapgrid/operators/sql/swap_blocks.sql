-- Headers of blocks holding a stored swap, repeats kept.
SELECT chain, number, CAST(number AS BIGINT) AS block_number, feeRecipient, miner, hash, timestamp
FROM block_headers
WHERE (chain, CAST(number AS BIGINT)) IN (SELECT (chain, block_number) FROM raw_swaps WHERE block_number IS NOT NULL)
