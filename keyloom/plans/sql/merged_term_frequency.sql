-- Documents and total occurrences per field, analyzer and term of the replace-loaded index.
WITH terms AS (
WITH docs AS (
WITH b AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, *
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), latest AS (SELECT DISTINCT ON (_id) * FROM b ORDER BY _id, seq DESC)
SELECT _id, name, description FROM latest
UNION ALL
SELECT _id, name, description FROM stored_documents s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b._id = s._id)
), f AS (
  SELECT _id, 'name' AS field, name AS v FROM docs WHERE name IS NOT NULL
  UNION ALL SELECT _id, 'description', description FROM docs WHERE description IS NOT NULL
), t AS (
  SELECT _id, field, 'keyword' AS analyzer, v AS term FROM f
  UNION ALL
  SELECT _id, field, 'standard', unnest(regexp_extract_all(lower(v), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) FROM f
  UNION ALL
  SELECT _id, field, 'ngram', substring(v, i, 1) FROM f, range(1, length(v) + 1) r(i) WHERE field = 'name'
  UNION ALL
  SELECT _id, field, 'ngram', substring(v, i, 2) FROM f, range(1, length(v)) r(i) WHERE field = 'name'
)
SELECT _id, field, analyzer, term, count(*) AS tf FROM t GROUP BY ALL
)
SELECT field, analyzer, term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS total_tf FROM terms GROUP BY ALL
