-- Attribute maps folded per composite id in seq order; later entries set their keys.
WITH b AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, seq, attrs
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), ids AS (SELECT _id, bool_or(attrs IS NOT NULL) AS has_attrs FROM b GROUP BY _id),
e AS (SELECT _id, seq, unnest(map_entries(attrs)) AS kv FROM b WHERE attrs IS NOT NULL),
k AS (SELECT _id, kv.key AS k, arg_max_null(kv.value, seq) AS v FROM e GROUP BY 1, 2),
m AS (SELECT _id, map_from_entries(list(struct_pack(key := k, value := v))) AS attrs FROM k GROUP BY _id),
r AS (
  SELECT ids._id, CASE WHEN has_attrs
      THEN coalesce(m.attrs, map_from_entries([]::STRUCT(key VARCHAR, value VARCHAR)[])) END AS attrs
  FROM ids LEFT JOIN m USING (_id)
)
SELECT _id, attrs, CAST(cardinality(attrs) AS INTEGER) AS n_keys FROM r
