SELECT * FROM ({block_rows})
