-- One record per cluster of person ids: the latest non-NULL value of every field.
WITH RECURSIVE b AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, name, birthday, description
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), m AS (
  SELECT DISTINCT 'n' || lower(trim(nfc_normalize(name))) || '|' || CAST(birthday AS VARCHAR) AS grp, _id FROM b
  UNION
  SELECT DISTINCT 'd' || description, _id FROM b WHERE length(description) >= 200
),
hub AS (SELECT grp, min(_id) AS h FROM m GROUP BY grp),
e AS (
  SELECT DISTINCT m._id AS a, hub.h AS b FROM m JOIN hub USING (grp) WHERE m._id <> hub.h
  UNION SELECT DISTINCT hub.h, m._id FROM m JOIN hub USING (grp) WHERE m._id <> hub.h
),
nodes AS (SELECT DISTINCT _id FROM b),
reach(node, comp) AS (
  SELECT _id, _id FROM nodes
  UNION
  SELECT e.b, r.comp FROM reach r JOIN e ON r.node = e.a
),
c AS (SELECT node, min(comp) AS cluster FROM reach GROUP BY node),
r AS (
  SELECT c.cluster, p.* FROM (
    SELECT DISTINCT ON (seq) md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, *
    FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL) p JOIN c ON p._id = c.node
), entries AS (SELECT cluster, seq, unnest(map_entries(attrs)) AS e FROM r WHERE attrs IS NOT NULL),
keys AS (SELECT cluster, e.key AS k, arg_max_null(e.value, seq) AS v FROM entries GROUP BY ALL),
maps AS (SELECT cluster, map_from_entries(list(struct_pack(key := k, value := v))) AS attrs FROM keys GROUP BY cluster),
g AS (
  SELECT cluster, list_sort(list(DISTINCT _id)) AS ids, list_sort(list(DISTINCT name)) AS names, count(*) AS n_rows,
    arg_max(name, seq) AS name, arg_max(birthday, seq) AS birthday, arg_max(age, seq) AS age,
    arg_max(description, seq) FILTER (WHERE description IS NOT NULL) AS description,
    arg_max("decimal", seq) FILTER (WHERE "decimal" IS NOT NULL) AS "decimal", bool_or(attrs IS NOT NULL) AS has_attrs
  FROM r GROUP BY cluster
)
SELECT cluster, ids, names, n_rows, name, birthday, age, description, "decimal",
  CASE WHEN has_attrs THEN coalesce(maps.attrs, map_from_entries([]::STRUCT(key VARCHAR, value VARCHAR)[])) END AS attrs
FROM g LEFT JOIN maps USING (cluster)
