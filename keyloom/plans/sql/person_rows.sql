SELECT * FROM person_batches
