SELECT DISTINCT * FROM person_batches
