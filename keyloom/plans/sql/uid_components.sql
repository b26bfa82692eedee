-- Users linked through the same ip on the same UTC day, transitively (reachability by recursion).
WITH RECURSIVE p AS (
  SELECT uid, ip, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM query_log WHERE uid IS NOT NULL
), m AS (SELECT DISTINCT ip, CAST(ts AS DATE) AS day, uid FROM p WHERE ts >= TIMESTAMP '0001-01-01'),
hub AS (SELECT ip, day, min(uid) AS h FROM m GROUP BY 1, 2),
e AS (
  SELECT DISTINCT m.uid AS a, hub.h AS b FROM m JOIN hub USING (ip, day) WHERE m.uid <> hub.h
  UNION SELECT DISTINCT hub.h, m.uid FROM m JOIN hub USING (ip, day) WHERE m.uid <> hub.h
),
nodes AS (SELECT DISTINCT uid FROM p),
reach(node, comp) AS (
  SELECT uid, uid FROM nodes
  UNION
  SELECT e.b, r.comp FROM reach r JOIN e ON r.node = e.a
),
c AS (SELECT node, min(comp) AS component FROM reach GROUP BY node)
SELECT node AS uid, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
