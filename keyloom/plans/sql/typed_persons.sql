SELECT DISTINCT seq, name, CAST(CAST(birthday AS TIMESTAMP) AS DATE) AS birthday, age, description
FROM person_batches WHERE name IS NOT NULL AND age IS NOT NULL
