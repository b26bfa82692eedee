WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log),
c AS (
  SELECT CASE WHEN country IS NULL OR trim(country) = '' THEN 'UNKNOWN' ELSE upper(trim(country)) END AS country,
    province, city FROM req
)
SELECT CAST(3 - grouping(country) - grouping(province) - grouping(city) AS INTEGER) AS level,
  country, province, city, count(*) AS n_requests
FROM c GROUP BY ROLLUP (country, province, city)
