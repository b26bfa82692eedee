-- Current uc cells of each row key as one wide row.
WITH cur AS (
  SELECT row_key, family, qualifier, arg_max(value, (written_at, value)) AS value
  FROM stored_cells GROUP BY 1, 2, 3
)
SELECT row_key,
  max(value) FILTER (WHERE qualifier = 'birthday') AS birthday,
  max(value) FILTER (WHERE qualifier = 'age') AS age,
  max(value) FILTER (WHERE qualifier = 'description') AS description,
  max(value) FILTER (WHERE qualifier = 'decimal') AS "decimal",
  max(value) FILTER (WHERE qualifier = 'attrs') AS attrs,
  max(value) FILTER (WHERE qualifier = 'nickname') AS nickname,
  max(value) FILTER (WHERE qualifier = 'batch_no') AS batch_no,
  max(value) FILTER (WHERE qualifier = 'seq') AS seq
FROM cur WHERE family = 'uc' GROUP BY row_key
