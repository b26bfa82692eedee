-- Versions of each person's record: a row whose fields differ from the row before starts one.
WITH b AS (
  SELECT DISTINCT ON (seq) md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, *,
    row(name, birthday, age, description, "decimal", list_sort(map_entries(attrs))) AS state
  FROM person_batches WHERE name IS NOT NULL AND birthday IS NOT NULL
), c AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY _id) AS n, lag(state) OVER w AS before
  FROM b WINDOW w AS (PARTITION BY _id ORDER BY seq)
), v AS (SELECT * FROM c WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT _id, CAST(row_number() OVER w AS INT) AS version_no, seq AS valid_from, lead(seq) OVER w AS valid_to,
  coalesce(lead(place) OVER w, n + 1) - place AS n_rows, name, birthday, age, description, "decimal", attrs
FROM v WINDOW w AS (PARTITION BY _id ORDER BY seq)
