-- Block store rows: parsed headers of blocks that hold a stored swap.
SELECT h.chain, c.chain_id,
       CAST(h.number AS BIGINT) AS block_number,
       lower(CASE WHEN h.feeRecipient IS NOT NULL AND h.feeRecipient <> '' THEN h.feeRecipient ELSE h.miner END) AS fee_recipient,
       h.hash AS block_hash,
       CAST(h.timestamp AS BIGINT) AS timestamp
FROM block_headers h
LEFT JOIN chains c ON c.name = h.chain
WHERE (h.chain, CAST(h.number AS BIGINT)) IN (SELECT (chain, block_number) FROM raw_swaps WHERE block_number IS NOT NULL)
