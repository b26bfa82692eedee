WITH cur AS (
  SELECT row_key, family, qualifier, arg_max(value, (written_at, value)) AS value
  FROM stored_cells GROUP BY 1, 2, 3
)
SELECT family, qualifier, count(*) AS n_cells, count(*) FILTER (WHERE value = '') AS n_empty,
  count(DISTINCT row_key) AS n_row_keys, CAST(max(length(value)) AS INTEGER) AS max_chars
FROM cur GROUP BY 1, 2
