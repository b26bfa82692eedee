-- For every standard term, the sorted distinct requests whose query holds it.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, query FROM query_log),
t AS (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) AS term FROM r WHERE query IS NOT NULL)
SELECT term, count(*) AS n_docs, list(request_id ORDER BY request_id) AS postings FROM t GROUP BY term
