WITH ids AS (
  SELECT DISTINCT batch_no, md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id
  FROM person_batches WHERE birthday IS NOT NULL
), firsts AS (SELECT _id, min(batch_no) AS first_batch FROM ids GROUP BY _id),
flags AS (
  SELECT i.batch_no, (i.batch_no = f.first_batch AND i._id NOT IN (SELECT _id FROM stored_documents)) AS ins
  FROM ids i JOIN firsts f USING (_id)
), per AS (
  SELECT batch_no, count(*) AS n_rows, count(*) FILTER (WHERE birthday IS NULL) AS n_rejected
  FROM person_batches GROUP BY batch_no
)
SELECT p.batch_no, p.n_rows, p.n_rejected,
  coalesce(count(f.batch_no), 0) AS n_ids,
  coalesce(count(*) FILTER (WHERE f.ins), 0) AS n_inserted,
  coalesce(count(*) FILTER (WHERE NOT f.ins), 0) AS n_replaced
FROM per p LEFT JOIN flags f USING (batch_no)
GROUP BY p.batch_no, p.n_rows, p.n_rejected
