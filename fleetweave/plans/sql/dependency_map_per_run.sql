SELECT * FROM run_triplets
