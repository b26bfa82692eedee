-- Cell text of person columns: NULL '', epoch milliseconds, full-scale decimals, compact JSON maps.
SELECT DISTINCT seq,
  coalesce(CAST(epoch_ms(date_trunc('millisecond', CAST(birthday AS TIMESTAMP))) AS VARCHAR), '') AS birthday_cell,
  coalesce(CAST(age AS VARCHAR), '') AS age_cell,
  coalesce(description, '') AS description_cell,
  coalesce(CAST("decimal" AS VARCHAR), '') AS decimal_cell,
  coalesce(CAST(to_json(attrs) AS VARCHAR), '') AS attrs_cell
FROM person_batches
