-- Keyword, standard and ngram terms of name and description of each person document
-- (greatest seq per composite id).
WITH d AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, max(seq) AS seq
  FROM person_batches WHERE birthday IS NOT NULL GROUP BY 1
), docs AS (SELECT DISTINCT d._id, p.name, p.description FROM d JOIN person_batches p ON p.seq = d.seq),
f AS (
  SELECT _id, 'name' AS field, name AS v FROM docs WHERE name IS NOT NULL
  UNION ALL SELECT _id, 'description', description FROM docs WHERE description IS NOT NULL
), t AS (
  SELECT _id, field, 'keyword' AS analyzer, v AS term FROM f
  UNION ALL
  SELECT _id, field, 'standard', unnest(regexp_extract_all(lower(v), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) FROM f
  UNION ALL
  SELECT _id, field, 'ngram', substring(v, i, 1) FROM f, range(1, length(v) + 1) r(i)
  UNION ALL
  SELECT _id, field, 'ngram', substring(v, i, 2) FROM f, range(1, length(v)) r(i)
)
SELECT _id, field, analyzer, term, count(*) AS tf FROM t GROUP BY ALL
