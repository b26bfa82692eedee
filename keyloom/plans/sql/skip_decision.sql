WITH new AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, seq
  FROM person_batches WHERE birthday IS NOT NULL
)
SELECT _id, 'stored' AS origin, CAST(NULL AS BIGINT) AS seq FROM stored_documents
UNION ALL
SELECT _id, 'batch', min(seq) FROM new WHERE _id NOT IN (SELECT _id FROM stored_documents) GROUP BY _id
