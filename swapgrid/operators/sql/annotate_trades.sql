SELECT * FROM ({annotated_eval})
