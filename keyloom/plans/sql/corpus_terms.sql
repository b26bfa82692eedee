-- Standard terms: one Han character, or a run of non-Han letters and digits.
WITH t AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) AS term
  FROM documents WHERE text IS NOT NULL
)
SELECT doc_id, term, count(*) AS tf FROM t GROUP BY 1, 2
