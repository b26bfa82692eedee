-- Person descriptions split by the words of the distinct queries, finely and coarsely.
WITH RECURSIVE texts AS (
  SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(query)), '\s+', ' ', 'g')) AS t FROM query_log WHERE query IS NOT NULL
), places AS (
  SELECT t, i, n, t[i : i + n - 1] AS word,
    CASE WHEN i > 1 AND regexp_full_match(t[i - 1], '\p{Han}') THEN t[i - 1] ELSE '' END AS before,
    CASE WHEN regexp_full_match(t[i + n], '\p{Han}') THEN t[i + n] ELSE '' END AS after
  FROM (SELECT t, unnest(range(1, length(t) + 1)) AS i FROM texts), range(1, 5) r(n) WHERE i + n - 1 <= length(t)
), counts AS (
  SELECT word, count(DISTINCT t) AS n_texts, least(count(DISTINCT before), count(DISTINCT after)) AS n_neighbours
  FROM places WHERE regexp_full_match(word, '\p{Han}+') GROUP BY 1
), cuts AS (
  SELECT c.*, c.n_texts * (SELECT count(*) FROM texts) / (a.n_texts * b.n_texts) AS cohesion
  FROM (SELECT *, unnest(range(1, length(word))) AS cut FROM counts WHERE length(word) > 1) c
  JOIN counts a ON a.word = c.word[1 : cut] JOIN counts b ON b.word = c.word[cut + 1 :]
), words AS (
  SELECT word, n_texts, min(cohesion) AS cohesion, n_neighbours FROM cuts
  GROUP BY ALL HAVING n_texts >= 5 AND min(cohesion) >= 3 AND n_neighbours >= 3
),
latest AS (
  SELECT md5(name || CAST(CAST(birthday AS TIMESTAMP) AS VARCHAR)) AS _id, max(seq) AS seq
  FROM person_batches WHERE birthday IS NOT NULL GROUP BY 1
), docs AS (
  SELECT DISTINCT latest._id, lower(p.description) AS d FROM latest JOIN person_batches p ON p.seq = latest.seq WHERE p.description IS NOT NULL
), chars AS (
  SELECT _id, d, unnest(range(1, length(d) + 1)) AS i FROM docs
), spans AS (
  SELECT _id, i, n, word FROM chars, range(2, 5) r(n) JOIN words ON word = d[i : i + n - 1]
), step AS (
  SELECT chars._id, chars.i, coalesce(max(n), 1) AS n FROM chars LEFT JOIN spans USING (_id, i) GROUP BY 1, 2
), walk(_id, i) AS (
  SELECT _id, 1 FROM docs UNION ALL SELECT walk._id, walk.i + step.n FROM walk JOIN step USING (_id, i)
), terms AS (
  SELECT _id, 'max_word' AS analyzer, word AS term FROM spans
  UNION ALL
  SELECT _id, 'max_word', d[i] FROM chars WHERE regexp_full_match(d[i], '\p{Han}')
    AND NOT EXISTS (SELECT 1 FROM spans s WHERE s._id = chars._id AND s.i <= chars.i AND chars.i < s.i + s.n)
  UNION ALL
  SELECT walk._id, 'smart', d[walk.i : walk.i + step.n - 1] FROM walk JOIN step USING (_id, i) JOIN docs USING (_id) WHERE regexp_full_match(d[walk.i], '\p{Han}')
  UNION ALL
  SELECT _id, analyzer, unnest(regexp_extract_all(d, '(?:[^\P{L}\p{Han}]|\p{N})+')) FROM docs, (VALUES ('max_word'), ('smart')) a(analyzer)
)
SELECT _id, analyzer, term, count(*) AS tf FROM terms GROUP BY ALL
