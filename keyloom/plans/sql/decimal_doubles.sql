SELECT DISTINCT seq, CAST("decimal" AS DOUBLE) AS "decimal" FROM person_batches
