SELECT DISTINCT ON (request_id) * FROM query_log
