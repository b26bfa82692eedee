SELECT DISTINCT seq, name AS _id FROM person_batches
