-- Staged blocks: one row per (chain, block_number), latest timestamp (NULLs last), then smallest hash and recipient.
SELECT chain, chain_id, block_number, lower(fee_recipient) AS fee_recipient, block_hash, timestamp AS block_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY chain, block_number
                               ORDER BY timestamp DESC NULLS LAST, block_hash ASC NULLS LAST,
                                        fee_recipient ASC NULLS LAST) AS rn
  FROM ({block_rows})
) WHERE rn = 1
