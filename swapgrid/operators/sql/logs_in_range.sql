SELECT chain, address, topics, data, blockNumber, transactionHash, logIndex, landed_at FROM ({swap_logs_ranged})
