-- Queries that gained the most users over the week before.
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
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week, query AS query_norm, count(DISTINCT uid) AS n_uids
  FROM p WHERE uid IS NOT NULL AND ts >= TIMESTAMP '0001-01-01' AND query <> '' GROUP BY ALL
), c AS (
  SELECT w.*, coalesce(b.n_uids, 0) AS n_uids_before
  FROM w LEFT JOIN w b ON b.week = w.week - 7 AND b.query_norm = w.query_norm
  WHERE w.week - 7 IN (SELECT week FROM w)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_uids - n_uids_before DESC, n_uids DESC, query_norm) AS rank
  FROM c WHERE n_uids > n_uids_before
)
SELECT week, CAST(rank AS INT) AS rank, query_norm, n_uids, n_uids_before FROM r WHERE rank <= 10
