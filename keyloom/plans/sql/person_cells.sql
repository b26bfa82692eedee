-- Seven cells per person row under row key name and family uc.
WITH t AS (
  SELECT name,
    coalesce(CAST(batch_no AS VARCHAR), '') AS batch_no,
    coalesce(CAST(seq AS VARCHAR), '') AS seq,
    coalesce(CAST(epoch_ms(date_trunc('millisecond', CAST(birthday AS TIMESTAMP))) AS VARCHAR), '') AS birthday,
    coalesce(CAST(age AS VARCHAR), '') AS age,
    coalesce(description, '') AS description,
    coalesce(CAST("decimal" AS VARCHAR), '') AS "decimal",
    coalesce(CAST(to_json(attrs) AS VARCHAR), '') AS attrs
  FROM person_batches
)
SELECT name AS row_key, 'uc' AS family, qualifier, value
FROM t UNPIVOT (value FOR qualifier IN (batch_no, seq, birthday, age, description, "decimal", attrs))
