-- Late arrivals per UTC day. Reads the view query_log_rows: the log of one file
-- with its row position in the file as pos.
WITH p AS (SELECT request_id, pos, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM query_log_rows),
v AS (SELECT request_id, pos, CASE WHEN ts >= TIMESTAMP '0001-01-01' THEN ts END AS ts FROM p),
q AS (SELECT *, max(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v),
f AS (SELECT request_id, pos, ts, coalesce(ts < seen - INTERVAL 1 HOUR, false) AS late FROM q WHERE ts IS NOT NULL),
firsts AS (SELECT DISTINCT ON (request_id) * FROM f ORDER BY request_id, pos)
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late FROM firsts GROUP BY 1
