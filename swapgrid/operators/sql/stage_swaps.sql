SELECT * FROM ({staged_swaps})
