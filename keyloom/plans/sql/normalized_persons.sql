SELECT batch_no, seq, name,
  strftime(date_trunc('millisecond', coalesce(CAST(birthday AS TIMESTAMP), TIMESTAMP '1970-01-01')), '%Y-%m-%d %H:%M:%S.%g') AS birthday,
  age, description, CAST("decimal" AS DOUBLE) AS "decimal", attrs
FROM person_batches
