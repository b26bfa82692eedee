-- Row keys (names) that several persons (name, birthday) write cells to.
WITH p AS (
  SELECT name, birthday, count(DISTINCT seq) AS n FROM person_batches
  WHERE name IS NOT NULL AND name <> '' GROUP BY name, birthday
)
SELECT name AS row_key, count(*) AS n_persons, CAST(sum(n) AS BIGINT) AS n_rows
FROM p GROUP BY name HAVING count(*) >= 2
