-- Each distinct sttime text and its reading by the four accepted formats.
WITH r AS (SELECT DISTINCT sttime FROM query_log), p AS (SELECT sttime, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM r)
SELECT sttime, CASE WHEN ts >= TIMESTAMP '0001-01-01' AND ts < TIMESTAMP '9999-12-31 23:59:59.999999' + INTERVAL 1 MICROSECOND THEN ts END AS ts FROM p
