-- Replace load onto an empty index: the latest row of every accepted id.
WITH b AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, *
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), latest AS (SELECT DISTINCT ON (_id) * FROM b ORDER BY _id, seq DESC)
SELECT _id, batch_no, seq, name,
  strftime(date_trunc('millisecond', CAST(birthday AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S.%g') AS birthday,
  age, description, CAST("decimal" AS DOUBLE) AS "decimal", attrs,
  CAST(NULL AS VARCHAR) AS source, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM latest
