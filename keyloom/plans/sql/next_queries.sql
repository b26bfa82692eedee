-- The five queries that most users ask right after each query, within a session.
WITH req AS (SELECT DISTINCT ON (request_id) request_id, uid, sttime, query FROM query_log),
p AS (SELECT request_id, uid, trim(regexp_replace(lower(nfc_normalize(query)), '\s+', ' ', 'g')) AS query, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM req),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS brk
  FROM p WHERE uid IS NOT NULL AND ts >= TIMESTAMP '0001-01-01'
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY uid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM g),
n AS (
  SELECT uid, query, lead(query) OVER (PARTITION BY uid, sid ORDER BY ts, request_id) AS next_query
  FROM s WHERE query IS NOT NULL AND query <> ''
),
c AS (
  SELECT query AS query_norm, next_query, count(DISTINCT uid) AS n_uids, count(*) AS n_steps
  FROM n WHERE next_query <> query GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY query_norm ORDER BY n_uids DESC, n_steps DESC, next_query) AS rank FROM c)
SELECT query_norm, CAST(rank AS INT) AS rank, next_query, n_uids, n_steps FROM r WHERE rank <= 5
