WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log),
e AS (SELECT request_id, unnest(map_entries(properties)) AS kv FROM req WHERE properties IS NOT NULL),
v AS (
  SELECT request_id, kv.key AS prop_key,
    unnest(CASE WHEN len(kv.value) = 0 THEN [NULL::VARCHAR] ELSE list_distinct(kv.value) END) AS prop_value
  FROM e
)
SELECT prop_key, prop_value, count(*) AS n_requests FROM v GROUP BY 1, 2
