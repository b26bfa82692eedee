-- Latest version per cell: later written_at, then the greater value.
SELECT row_key, family, qualifier, arg_max(value, (written_at, value)) AS value
FROM stored_cells GROUP BY 1, 2, 3
