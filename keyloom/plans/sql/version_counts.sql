-- Stored versions per family and qualifier of the cell table.
WITH c AS (SELECT row_key, family, qualifier, count(*) AS n FROM stored_cells GROUP BY 1, 2, 3)
SELECT family, qualifier, count(*) AS n_cells, CAST(sum(n) AS BIGINT) AS n_versions,
  max(n) AS max_versions, count(*) FILTER (WHERE n > 1) AS n_multi_version
FROM c GROUP BY 1, 2
