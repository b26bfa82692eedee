SELECT lower(trim(nfc_normalize(name))) AS name_norm, birthday,
  count(DISTINCT name) AS n_variants, count(DISTINCT seq) AS n_rows
FROM person_batches GROUP BY 1, 2 HAVING count(DISTINCT name) >= 2
