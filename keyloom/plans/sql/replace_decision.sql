WITH new AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, seq
  FROM person_batches WHERE birthday IS NOT NULL
)
SELECT _id, 'batch' AS origin, max(seq) AS seq FROM new GROUP BY _id
UNION ALL
SELECT _id, 'stored', CAST(NULL AS BIGINT) FROM stored_documents WHERE _id NOT IN (SELECT _id FROM new)
