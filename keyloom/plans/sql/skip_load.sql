-- Skip load of all person batches: stored ids keep their row, new ids take their first row.
WITH b AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, *
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), first AS (SELECT DISTINCT ON (_id) * FROM b ORDER BY _id, seq ASC)
SELECT _id, batch_no, seq, name,
  strftime(date_trunc('millisecond', CAST(birthday AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S.%g') AS birthday,
  age, description, CAST("decimal" AS DOUBLE) AS "decimal", attrs,
  CAST(NULL AS VARCHAR) AS source, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM first f WHERE NOT EXISTS (SELECT 1 FROM stored_documents s WHERE s._id = f._id)
UNION ALL
SELECT _id, NULL, NULL, name, birthday, age, description, "decimal", attrs, source, updated_at
FROM stored_documents
