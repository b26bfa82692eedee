-- Current key-value cells per y/m/d prefix of the row key (text before the first '-').
WITH cur AS (
  SELECT rowkey AS row_key, coalesce(arg_max_null(value, put_at), '') AS value FROM kv_puts GROUP BY rowkey
), d AS (
  SELECT row_key, value,
    CASE WHEN contains(row_key, '-') AND regexp_full_match(split_part(row_key, '-', 1), '\d{4}/\d{1,2}/\d{1,2}')
      THEN CAST(try_strptime(split_part(row_key, '-', 1), '%Y/%m/%d') AS DATE) END AS day
  FROM cur
)
SELECT day, count(DISTINCT row_key) AS n_keys, count(*) FILTER (WHERE value = '') AS n_empty FROM d GROUP BY day
