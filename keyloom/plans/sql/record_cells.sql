-- The record table as cells keyed on id; a struct is an object of its non-NULL fields.
WITH t AS (
  SELECT CAST(id AS VARCHAR) AS row_key,
    coalesce(str, '') AS str,
    coalesce(CAST(to_json(mp) AS VARCHAR), '') AS mp,
    coalesce(CAST(to_json(lst) AS VARCHAR), '') AS lst,
    CASE WHEN strct IS NULL THEN '' ELSE '{' || concat_ws(',',
      CASE WHEN strct.A IS NOT NULL THEN '"A":' || CAST(to_json(strct.A) AS VARCHAR) END,
      CASE WHEN strct.B IS NOT NULL THEN '"B":' || CAST(to_json(strct.B) AS VARCHAR) END) || '}' END AS strct,
    coalesce(event__date, '') AS event__date,
    coalesce(part, '') AS part
  FROM part_records
)
SELECT row_key, 'uc' AS family, qualifier, value
FROM t UNPIVOT (value FOR qualifier IN (str, mp, lst, strct, event__date, part))
