-- Impossible ages per origin and source.
WITH b AS (
  SELECT DISTINCT ON (_id) _id, age FROM (
    SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, seq, age
    FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL) ORDER BY _id, seq DESC
), d AS (
  SELECT 'stored' AS origin, source, age FROM stored_documents UNION ALL SELECT 'batch', NULL, age FROM b
)
SELECT origin, source, count(*) AS n_documents, count(*) FILTER (WHERE age < 0) AS n_below,
  count(*) FILTER (WHERE age > 130) AS n_above, min(age) AS min_age, max(age) AS max_age
FROM d GROUP BY origin, source
