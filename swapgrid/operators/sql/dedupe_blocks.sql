SELECT * FROM ({staged_blocks})
