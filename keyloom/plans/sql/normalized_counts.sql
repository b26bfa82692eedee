WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log)
SELECT trim(regexp_replace(lower(nfc_normalize(query)), '\s+', ' ', 'g')) AS query_norm,
  count(*) AS n_requests, count(DISTINCT uid) AS n_uids
FROM req WHERE query IS NOT NULL GROUP BY 1
