WITH puts AS (SELECT DISTINCT rowkey, value, put_at FROM kv_puts)
SELECT rowkey, count(*) AS n_puts, count(*) FILTER (WHERE value IS NULL OR value = '') AS n_empty,
  min(put_at) AS first_put, max(put_at) AS last_put, coalesce(arg_max_null(value, put_at), '') AS last_value
FROM puts GROUP BY rowkey
