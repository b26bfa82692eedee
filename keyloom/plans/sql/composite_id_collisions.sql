-- Ids that several (part, supplier) tuples share when key texts are joined without separator.
SELECT md5(CAST(l_partkey AS VARCHAR) || CAST(l_suppkey AS VARCHAR)) AS _id,
       count(DISTINCT (l_partkey, l_suppkey)) AS n_tuples, count(*) AS n_rows
FROM lineitem GROUP BY 1 HAVING count(DISTINCT (l_partkey, l_suppkey)) >= 2
