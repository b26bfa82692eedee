SELECT * FROM query_log
