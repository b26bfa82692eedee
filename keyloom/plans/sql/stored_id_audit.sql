-- Stored ids against the composite id recomputed from the stored name and birthday text.
WITH d AS (
  SELECT _id, name, CASE
      WHEN regexp_full_match(birthday, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(birthday, '%Y-%m-%d %H:%M:%S.%g')
      WHEN regexp_full_match(birthday, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(birthday, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(birthday, '\d{4}-\d{2}-\d{2}') THEN try_strptime(birthday, '%Y-%m-%d')
      WHEN regexp_full_match(birthday, '[+-]?\d{1,18}')
           AND CAST(birthday AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamp(CAST(birthday AS BIGINT) * 1000)
    END AS born
  FROM stored_documents
), r AS (SELECT _id, md5(name || CAST(born AS VARCHAR)) AS recomputed_id FROM d)
SELECT _id, recomputed_id,
  CASE WHEN recomputed_id IS NULL THEN 'no_key' WHEN recomputed_id = _id THEN 'match' ELSE 'legacy' END AS status
FROM r
