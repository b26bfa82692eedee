-- Fresh index keyed on name alone: the latest row per name, normalised.
WITH latest AS (SELECT DISTINCT ON (name) * FROM person_batches WHERE name IS NOT NULL ORDER BY name, seq DESC)
SELECT name AS _id, batch_no, seq, name,
  strftime(date_trunc('millisecond', coalesce(CAST(birthday AS TIMESTAMP), TIMESTAMP '1970-01-01')), '%Y-%m-%d %H:%M:%S.%g') AS birthday,
  age, description, CAST("decimal" AS DOUBLE) AS "decimal", attrs
FROM latest
