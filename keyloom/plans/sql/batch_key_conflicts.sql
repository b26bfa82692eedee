SELECT batch_no, md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id,
       count(DISTINCT seq) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM person_batches WHERE birthday IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT seq) >= 2
