-- Standard terms of the description of each document (greatest seq per composite id).
WITH d AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, max(seq) AS seq
  FROM person_batches WHERE birthday IS NOT NULL GROUP BY 1
), t AS (
  SELECT DISTINCT d._id, p.description FROM d JOIN person_batches p ON p.seq = d.seq WHERE p.description IS NOT NULL
), e AS (SELECT _id, unnest(regexp_extract_all(lower(description), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) AS term FROM t)
SELECT _id, term, count(*) AS tf FROM e GROUP BY 1, 2
