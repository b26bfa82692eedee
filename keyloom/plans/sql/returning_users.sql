-- Users of each cohort that search again in later weeks.
WITH req AS (SELECT DISTINCT ON (request_id) request_id, uid, sttime, query FROM query_log),
p AS (SELECT request_id, uid, trim(regexp_replace(lower(nfc_normalize(query)), '\s+', ' ', 'g')) AS query, CASE
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sttime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(sttime, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sttime, '%Y-%m-%d')
    WHEN regexp_full_match(sttime, '[+-]?\d{1,18}')
         AND CAST(sttime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(sttime AS BIGINT) * 1000)
  END AS ts FROM req),
w AS (
  SELECT DISTINCT uid, CAST(date_trunc('week', ts) AS DATE) AS week
  FROM p WHERE uid IS NOT NULL AND ts >= TIMESTAMP '0001-01-01'
), c AS (SELECT uid, week, min(week) OVER (PARTITION BY uid) AS cohort_week FROM w),
n AS (SELECT cohort_week, count(DISTINCT uid) AS n_cohort FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, n_cohort, count(*) AS n_uids
FROM c JOIN n USING (cohort_week) GROUP BY ALL
