-- Every logged query as a phrase of terms against the stored descriptions.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log),
q AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(query)), '\s+', ' ', 'g')) AS query_norm, count(*) AS n_requests
  FROM req WHERE query IS NOT NULL GROUP BY 1
), qt AS (
  SELECT *, regexp_extract_all(lower(query_norm), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS terms FROM q
), d AS (
  SELECT _id, regexp_extract_all(lower(description), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS held
  FROM stored_documents WHERE description IS NOT NULL
), candidates AS (
  SELECT p.terms, d._id, d.held FROM (SELECT DISTINCT terms FROM qt WHERE len(terms) > 0) p
  JOIN d ON contains(' ' || array_to_string(d.held, ' ') || ' ', ' ' || array_to_string(p.terms, ' ') || ' ')
), m AS (
  SELECT terms, _id, len(held) AS n_terms,
    len(list_filter(range(1, len(held) - len(terms) + 2), lambda i: held[i : i + len(terms) - 1] = terms)) AS times
  FROM candidates
), r AS (
  SELECT terms, count(*) AS n_documents, list(_id ORDER BY times DESC, n_terms, _id)[1:10] AS top_ids FROM m GROUP BY 1
)
SELECT query_norm, n_requests, coalesce(n_documents, 0) AS n_documents, coalesce(top_ids, []) AS top_ids
FROM qt LEFT JOIN r USING (terms)
