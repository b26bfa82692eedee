WITH req AS (SELECT DISTINCT ON (request_id) request_id, sttime FROM query_log),
p AS (SELECT request_id, sttime, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM req)
SELECT request_id, sttime,
  CASE WHEN sttime IS NULL OR trim(sttime) = '' THEN 'missing' ELSE 'unparseable' END AS reason
FROM p WHERE ts IS NULL OR ts < TIMESTAMP '0001-01-01'
