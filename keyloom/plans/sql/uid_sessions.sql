WITH req AS (SELECT DISTINCT ON (request_id) request_id, uid, sttime, query FROM query_log),
p AS (SELECT uid, query, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM req),
g AS (
  SELECT uid, query, ts,
    CASE WHEN lag(ts) OVER (PARTITION BY uid ORDER BY ts) IS NULL
           OR ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM p WHERE uid IS NOT NULL AND ts >= TIMESTAMP '0001-01-01'
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT uid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_requests, count(DISTINCT query) AS n_distinct_queries
FROM s GROUP BY uid, sid
