SELECT s.chain, s.tx_hash, s.log_index, s.block_number, b.fee_recipient
FROM ({staged_swaps}) s LEFT JOIN ({staged_blocks}) b ON b.chain = s.chain AND b.block_number = s.block_number
