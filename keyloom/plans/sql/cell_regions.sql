-- The loaded person cells in sixteen key ranges of about equal size.
WITH t AS (
  SELECT name, seq AS put_order,
    coalesce(CAST(batch_no AS VARCHAR), '') AS batch_no,
    coalesce(CAST(seq AS VARCHAR), '') AS seq,
    coalesce(CAST(epoch_ms(date_trunc('millisecond', CAST(birthday AS TIMESTAMP))) AS VARCHAR), '') AS birthday,
    coalesce(CAST(age AS VARCHAR), '') AS age,
    coalesce(description, '') AS description,
    coalesce(CAST("decimal" AS VARCHAR), '') AS "decimal",
    coalesce(CAST(to_json(attrs) AS VARCHAR), '') AS attrs
  FROM person_batches WHERE name IS NOT NULL AND name <> ''
), puts AS (
  SELECT name AS row_key, 'uc' AS family, qualifier, value, 1 AS phase, put_order, value AS v2
  FROM t UNPIVOT (value FOR qualifier IN (batch_no, seq, birthday, age, description, "decimal", attrs))
), versions AS (
  SELECT row_key, family, qualifier, value, 0 AS phase, epoch_us(written_at) AS put_order, value AS v2 FROM stored_cells
  UNION ALL SELECT * FROM puts
), cells AS (
  SELECT row_key, family, qualifier, arg_max(value, (phase, put_order, v2)) AS value FROM versions GROUP BY 1, 2, 3
), r AS (
  SELECT row_key, count(*) AS n_cells, sum(strlen(row_key) + strlen(family) + strlen(qualifier) + strlen(value)) AS n_bytes FROM cells GROUP BY 1
), placed AS (
  SELECT *, 1 + 16 * (sum(n_bytes) OVER (ORDER BY row_key) - n_bytes) // sum(n_bytes) OVER () AS region_no FROM r
)
SELECT CAST(region_no AS INTEGER) AS region_no, min(row_key) AS start_key, max(row_key) AS end_key, count(*) AS n_rows,
  CAST(sum(n_cells) AS BIGINT) AS n_cells, CAST(sum(n_bytes) AS BIGINT) AS n_bytes
FROM placed GROUP BY 1
