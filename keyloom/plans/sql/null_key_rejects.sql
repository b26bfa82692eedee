SELECT DISTINCT seq, name, batch_no,
  CASE WHEN name IS NULL OR birthday IS NULL THEN 'null_key' ELSE 'empty_key' END AS reason
FROM person_batches WHERE name IS NULL OR birthday IS NULL OR name = ''
