-- The whole description of each document (greatest seq per composite id) as one term.
WITH d AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, max(seq) AS seq
  FROM person_batches WHERE birthday IS NOT NULL GROUP BY 1
)
SELECT DISTINCT d._id, p.description AS term, CAST(1 AS BIGINT) AS tf
FROM d JOIN person_batches p ON p.seq = d.seq WHERE p.description IS NOT NULL
