WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log),
t AS (
  SELECT CASE WHEN country IS NULL OR trim(country) = '' THEN 'UNKNOWN' ELSE upper(trim(country)) END AS country,
    unnest(regexp_extract_all(lower(query), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+')) AS term
  FROM req WHERE query IS NOT NULL
), c AS (SELECT country, term, count(*) AS n FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, term ASC) AS rank FROM c)
SELECT country, CAST(rank AS INTEGER) AS rank, term, n FROM r WHERE rank <= 10
