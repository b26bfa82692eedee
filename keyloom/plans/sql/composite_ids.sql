-- MD5 of name followed by the birthday text (trailing fraction zeros dropped).
SELECT DISTINCT seq, md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id FROM person_batches
