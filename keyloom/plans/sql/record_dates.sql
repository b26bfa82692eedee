-- The record table with event__date read by the four formats, then ISO 8601 with a zone.
WITH p AS (SELECT *, CASE
    WHEN regexp_full_match(event__date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(event__date, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match(event__date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(event__date, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(event__date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(event__date, '%Y-%m-%d')
    WHEN regexp_full_match(event__date, '[+-]?\d{1,18}')
         AND CAST(event__date AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(CAST(event__date AS BIGINT) * 1000)
    WHEN regexp_full_match(event__date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})')
      THEN CAST(TRY_CAST(event__date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
  END AS ts FROM part_records)
SELECT id, str, mp, lst, strct,
  CASE WHEN ts >= TIMESTAMP '0001-01-01' THEN ts END AS event__date, part
FROM p
