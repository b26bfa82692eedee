-- Person fields of the document index against the current cells under the person's name.
WITH cells AS (
  SELECT row_key, qualifier, arg_max(value, (written_at, value)) AS value
  FROM stored_cells WHERE family = 'uc' AND qualifier IN ('birthday', 'age', 'description', 'decimal') GROUP BY ALL
), docs AS (
  SELECT _id, name, unnest(['birthday', 'age', 'description', 'decimal']) AS field, birthday, age, description, "decimal" FROM stored_documents
), j AS (
  SELECT d.*, c.*, CASE field
    WHEN 'birthday' THEN try_cast(birthday AS TIMESTAMP) = CASE WHEN regexp_full_match(value, '[+-]?\d{1,15}') THEN make_timestamp(try_cast(value AS BIGINT) * 1000) END
      OR (value = '' AND birthday = '1970-01-01 00:00:00.000')
    WHEN 'age' THEN age = CASE WHEN regexp_full_match(value, '[+-]?\d+') THEN try_cast(value AS INT) END
    WHEN 'description' THEN description = value
    WHEN 'decimal' THEN "decimal" = CASE WHEN regexp_full_match(value, '[+-]?\d+(\.\d+)?') THEN try_cast(value AS DOUBLE) END
  END AS same,
  value = '' AND CASE field WHEN 'birthday' THEN birthday IS NULL WHEN 'age' THEN age IS NULL
    WHEN 'description' THEN description IS NULL ELSE "decimal" IS NULL END AS both_empty
  FROM docs d FULL JOIN cells c ON d.name = c.row_key AND d.field = c.qualifier
)
SELECT _id, coalesce(name, row_key) AS row_key, coalesce(field, qualifier) AS field,
  CASE WHEN _id IS NULL THEN 'missing_document' WHEN row_key IS NULL THEN 'missing_cell'
    WHEN same OR both_empty THEN 'equal' ELSE 'different' END AS status, value AS cell_value
FROM j
