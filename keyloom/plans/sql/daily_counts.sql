WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log),
p AS (SELECT *, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM req),
c AS (
  SELECT CAST(ts AS DATE) AS day,
    CASE WHEN country IS NULL OR trim(country) = '' THEN 'UNKNOWN' ELSE upper(trim(country)) END AS country,
    uid, query
  FROM p WHERE ts >= TIMESTAMP '0001-01-01'
)
SELECT day, country, count(*) AS n_requests, count(DISTINCT uid) AS n_uids, count(DISTINCT query) AS n_queries
FROM c GROUP BY 1, 2
