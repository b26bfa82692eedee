SELECT rowkey AS row_key, 'column_family' AS family, 'column_qualifier' AS qualifier,
  coalesce(arg_max_null(value, put_at), '') AS value
FROM kv_puts GROUP BY rowkey
