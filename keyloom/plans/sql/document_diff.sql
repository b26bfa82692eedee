-- Status of every document after a replace load, compared field by field with the stored index.
WITH after AS (
WITH b AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, *
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), latest AS (SELECT DISTINCT ON (_id) * FROM b ORDER BY _id, seq DESC)
SELECT _id, batch_no, seq, name,
  strftime(date_trunc('millisecond', CAST(birthday AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S.%g') AS birthday,
  age, description, CAST("decimal" AS DOUBLE) AS "decimal", attrs,
  CAST(NULL AS VARCHAR) AS source, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM latest
UNION ALL
SELECT _id, NULL, NULL, name, birthday, age, description, "decimal", attrs, source, updated_at
FROM stored_documents s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b._id = s._id)
), d AS (
  SELECT a._id, b._id AS b_id, a.seq,
    CAST((a.name IS DISTINCT FROM b.name) AS INTEGER)
    + CAST((a.birthday IS DISTINCT FROM b.birthday) AS INTEGER)
    + CAST((a.age IS DISTINCT FROM b.age) AS INTEGER)
    + CAST((a.description IS DISTINCT FROM b.description) AS INTEGER)
    + CAST((a."decimal" IS DISTINCT FROM b."decimal") AS INTEGER)
    + CAST((list_sort(map_entries(a.attrs)) IS DISTINCT FROM list_sort(map_entries(b.attrs))) AS INTEGER) AS n
  FROM after a LEFT JOIN stored_documents b ON a._id = b._id
)
SELECT _id,
  CASE WHEN b_id IS NULL THEN 'added' WHEN seq IS NULL THEN 'kept' WHEN n = 0 THEN 'unchanged' ELSE 'changed' END AS status,
  CAST(CASE WHEN b_id IS NULL THEN 0 ELSE n END AS INTEGER) AS n_fields_changed
FROM d
