SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, max(seq) AS seq
FROM person_batches WHERE birthday IS NOT NULL GROUP BY 1
