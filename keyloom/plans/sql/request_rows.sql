SELECT DISTINCT ON (request_id) request_id, uid, sttime FROM query_log
