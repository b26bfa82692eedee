-- The query log as cells keyed on request_id (re-sends give the same cells).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM query_log),
t AS (
  SELECT request_id,
    coalesce(query, '') AS query, coalesce(uid, '') AS uid, coalesce(ip, '') AS ip,
    coalesce(country, '') AS country, coalesce(province, '') AS province, coalesce(city, '') AS city,
    coalesce(sttime, '') AS sttime,
    coalesce(CAST(to_json(properties) AS VARCHAR), '') AS properties,
    coalesce(CAST(to_json(intension) AS VARCHAR), '') AS intension
  FROM r
)
SELECT request_id AS row_key, 'uc' AS family, qualifier, value
FROM t UNPIVOT (value FOR qualifier IN (query, uid, ip, country, province, city, sttime, properties, intension))
