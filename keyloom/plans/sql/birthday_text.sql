SELECT DISTINCT seq,
  strftime(date_trunc('millisecond', coalesce(CAST(birthday AS TIMESTAMP), TIMESTAMP '1970-01-01')), '%Y-%m-%d %H:%M:%S.%g') AS birthday
FROM person_batches
