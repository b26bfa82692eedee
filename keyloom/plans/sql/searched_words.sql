-- Strings of 2 to 4 Han characters that behave like words in the distinct queries.
WITH texts AS (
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
)
SELECT word, n_texts, cohesion, n_neighbours FROM words
