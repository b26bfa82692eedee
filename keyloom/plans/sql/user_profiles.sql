-- One profile per user.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log WHERE uid IS NOT NULL),
p AS (SELECT request_id, uid, province, city, properties, intension, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM req),
v AS (SELECT * REPLACE (CASE WHEN ts >= TIMESTAMP '0001-01-01' THEN ts END AS ts) FROM p),
a AS (
  SELECT uid, count(*) AS n_requests, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT CAST(ts AS DATE)) AS n_days
  FROM v GROUP BY uid
),
places AS (SELECT uid, province, city, count(*) AS n FROM v WHERE province IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
place AS (SELECT DISTINCT ON (uid) * FROM places ORDER BY uid, n DESC, province, city),
d AS (SELECT DISTINCT request_id, uid, lower(trim(unnest(properties['device']))) AS device FROM v),
devices AS (SELECT uid, device, count(*) AS n FROM d WHERE device IS NOT NULL GROUP BY ALL),
device AS (SELECT DISTINCT ON (uid) * FROM devices ORDER BY uid, n DESC, device),
i AS (SELECT DISTINCT request_id, uid, unnest(intension) AS intent FROM v),
counts AS (SELECT uid, intent, count(*) AS n FROM i WHERE intent IS NOT NULL GROUP BY ALL),
intents AS (SELECT uid, map_from_entries(list(struct_pack(key := intent, value := n))) AS intents FROM counts GROUP BY uid)
SELECT uid, n_requests, first_seen, last_seen, n_days, province, city, device,
  coalesce(intents, map_from_entries([]::STRUCT(key VARCHAR, value BIGINT)[])) AS intents
FROM a LEFT JOIN place USING (uid) LEFT JOIN device USING (uid) LEFT JOIN intents USING (uid)
