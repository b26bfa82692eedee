-- Lists of groups holding lists flattened to one row per innermost element (0-based positions).
WITH r AS (SELECT a, nestArray1 AS n1 FROM nest_records),
o AS (SELECT a, i, n1[i].b AS b, n1[i].nestArray2 AS n2 FROM r, generate_series(1, len(n1)) t(i))
SELECT a, CAST(i - 1 AS INTEGER) AS i, b, CAST(j - 1 AS INTEGER) AS j, n2[j].c AS c
FROM o, generate_series(1, len(n2)) u(j) WHERE coalesce(len(n2), 0) > 0
UNION ALL
SELECT a, CAST(i - 1 AS INTEGER), b, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM o WHERE coalesce(len(n2), 0) = 0
UNION ALL
SELECT a, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
FROM r WHERE coalesce(len(n1), 0) = 0
