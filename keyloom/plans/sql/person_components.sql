-- Ids linked by (birthday, normalised name) or by a shared description of 200+ code points.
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
c AS (SELECT node, min(comp) AS cluster FROM reach GROUP BY node)
SELECT node AS _id, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM c
