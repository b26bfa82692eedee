WITH req AS (SELECT DISTINCT ON (request_id) * FROM query_log),
tot AS (SELECT count(*) AS n FROM req)
SELECT uid, count(*) AS n_requests, count(*) / (SELECT n FROM tot) AS share, count(DISTINCT query) AS n_distinct_queries
FROM req WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) / (SELECT n FROM tot) >= 0.01
