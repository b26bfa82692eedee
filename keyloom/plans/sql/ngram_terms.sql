WITH d AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, max(seq) AS seq
  FROM person_batches WHERE birthday IS NOT NULL GROUP BY 1
), n AS (SELECT DISTINCT d._id, p.name FROM d JOIN person_batches p ON p.seq = d.seq),
g AS (
  SELECT _id, substring(name, i, 1) AS term FROM n, range(1, length(name) + 1) r(i)
  UNION ALL
  SELECT _id, substring(name, i, 2) FROM n, range(1, length(name)) r(i)
)
SELECT _id, term, count(*) AS tf FROM g GROUP BY 1, 2
