-- Batches up to 6 under replace into an emptied index, then the others under skip.
WITH b AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, *
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), early AS (SELECT DISTINCT ON (_id) * FROM b WHERE batch_no <= 6 ORDER BY _id, seq DESC),
late AS (SELECT DISTINCT ON (_id) * FROM b WHERE batch_no > 6 ORDER BY _id, seq),
d AS (SELECT * FROM early UNION ALL SELECT * FROM late WHERE _id NOT IN (SELECT _id FROM early))
SELECT _id, batch_no, seq, name,
  strftime(date_trunc('millisecond', CAST(birthday AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S.%g') AS birthday,
  age, description, CAST("decimal" AS DOUBLE) AS "decimal", attrs
FROM d
