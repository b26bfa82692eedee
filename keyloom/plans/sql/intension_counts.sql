WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log),
l AS (
  SELECT CASE WHEN country IS NULL OR trim(country) = '' THEN 'UNKNOWN' ELSE upper(trim(country)) END AS country,
    unnest(CASE WHEN intension IS NULL THEN [NULL::VARCHAR] ELSE list_distinct(intension) END) AS label
  FROM req
)
SELECT country, label, count(*) AS n_requests FROM l GROUP BY 1, 2
