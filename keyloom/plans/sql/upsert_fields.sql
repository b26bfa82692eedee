-- The fields the upsert rule keeps per id.
WITH loaded AS (
WITH b AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, batch_no, seq, name,
    strftime(date_trunc('millisecond', CAST(birthday AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S.%g') AS birthday,
    age, description, CAST("decimal" AS DOUBLE) AS "decimal", attrs,
    CAST(NULL AS VARCHAR) AS source, CAST(NULL AS TIMESTAMPTZ) AS updated_at, seq AS ord
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), u AS (
  SELECT * FROM b
  UNION ALL
  SELECT _id, NULL, NULL, name, birthday, age, description, "decimal", attrs, source, updated_at,
    -9223372036854775807 AS ord
  FROM stored_documents
), scalars AS (
  SELECT _id,
    arg_max(batch_no, ord) FILTER (WHERE batch_no IS NOT NULL) AS batch_no,
    arg_max(seq, ord) FILTER (WHERE seq IS NOT NULL) AS seq,
    arg_max(name, ord) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(birthday, ord) FILTER (WHERE birthday IS NOT NULL) AS birthday,
    arg_max(age, ord) FILTER (WHERE age IS NOT NULL) AS age,
    arg_max(description, ord) FILTER (WHERE description IS NOT NULL) AS description,
    arg_max("decimal", ord) FILTER (WHERE "decimal" IS NOT NULL) AS "decimal",
    arg_max(source, ord) FILTER (WHERE source IS NOT NULL) AS source,
    arg_max(updated_at, ord) FILTER (WHERE updated_at IS NOT NULL) AS updated_at,
    bool_or(attrs IS NOT NULL) AS has_attrs
  FROM u GROUP BY _id
), entries AS (
  SELECT _id, e.key AS k, e.value AS v, ord FROM (SELECT _id, ord, unnest(map_entries(attrs)) AS e FROM u WHERE attrs IS NOT NULL)
), keys AS (SELECT _id, k, arg_max_null(v, ord) AS v FROM entries GROUP BY _id, k),
maps AS (SELECT _id, map_from_entries(list(struct_pack(key := k, value := v))) AS attrs FROM keys GROUP BY _id)
SELECT s._id, s.batch_no, s.seq, s.name, s.birthday, s.age, s.description, s."decimal",
  CASE WHEN s.has_attrs THEN coalesce(m.attrs, map_from_entries([]::STRUCT(key VARCHAR, value VARCHAR)[])) END AS attrs,
  s.source, s.updated_at
FROM scalars s LEFT JOIN maps m USING (_id)
)
SELECT _id, age, description, "decimal", attrs, source FROM loaded
