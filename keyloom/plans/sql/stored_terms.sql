-- Keyword and standard terms of the stored documents' name and description.
WITH f AS (
  SELECT _id, 'name' AS field, name AS v FROM stored_documents WHERE name IS NOT NULL
  UNION ALL SELECT _id, 'description', description FROM stored_documents WHERE description IS NOT NULL
), t AS (
  SELECT _id, field, 'keyword' AS analyzer, v AS term FROM f
  UNION ALL
  SELECT _id, field, 'standard', unnest(regexp_extract_all(lower(v), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) FROM f
)
SELECT _id, field, analyzer, term, count(*) AS tf FROM t GROUP BY ALL
