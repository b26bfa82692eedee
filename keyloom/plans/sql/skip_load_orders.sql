-- Documents a skip load of orders adds: seed = even order keys (smallest key per id),
-- batch = keys not divisible by 3, first batch row per new id; NULL key parts take no part.
WITH keyed AS (
  SELECT md5(CAST(o_custkey AS VARCHAR) || CAST(o_orderdate AS VARCHAR)) AS _id, o_orderkey FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), seed AS (
  SELECT DISTINCT _id FROM keyed WHERE o_orderkey % 2 = 0
)
SELECT k._id, min(k.o_orderkey) AS o_orderkey
FROM keyed k WHERE k.o_orderkey % 3 <> 0 AND NOT EXISTS (SELECT 1 FROM seed s WHERE s._id = k._id)
GROUP BY k._id
