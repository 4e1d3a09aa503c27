, counts_m AS (SELECT member AS key, year, term, count(*) AS tf FROM vterms GROUP BY member, year, term),
counts_p AS (SELECT political_party AS key, year, term, count(*) AS tf FROM vterms
             WHERE political_party IS NOT NULL AND political_party <> '' GROUP BY political_party, year, term),
kw AS (
  SELECT 'member' AS key_kind, * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.key, c.year ORDER BY c.tf DESC, c.term) AS rank
    FROM counts_m c JOIN (
      SELECT year, term FROM (SELECT year, term, row_number() OVER (PARTITION BY year ORDER BY sum(tf) DESC, term) AS vr
                              FROM counts_m GROUP BY year, term HAVING count(*) <= 10) WHERE vr <= 100000) v USING (year, term))
  WHERE rank <= 20
  UNION ALL
  SELECT 'party' AS key_kind, * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.key, c.year ORDER BY c.tf DESC, c.term) AS rank
    FROM counts_p c JOIN (
      SELECT year, term FROM (SELECT year, term, row_number() OVER (PARTITION BY year ORDER BY sum(tf) DESC, term) AS vr
                              FROM counts_p GROUP BY year, term HAVING count(*) <= 10) WHERE vr <= 100000) v USING (year, term))
  WHERE rank <= 20),
sets AS (SELECT key_kind, key, year, list_sort(list(term)) AS words FROM kw GROUP BY key_kind, key, year),
paired AS (SELECT *, lag(year) OVER w AS prev_year, lag(words) OVER w AS prev_words
           FROM sets WINDOW w AS (PARTITION BY key_kind, key ORDER BY year))
SELECT key_kind, key, year, CAST(prev_year AS INTEGER) AS prev_year,
       list_sort(list_intersect(words, prev_words)) AS kept,
       list_sort(list_filter(words, lambda x: NOT list_contains(prev_words, x))) AS new,
       list_sort(list_filter(prev_words, lambda x: NOT list_contains(words, x))) AS lost,
       len(list_intersect(words, prev_words)) / len(list_distinct(list_concat(words, prev_words))) AS jaccard
FROM paired WHERE prev_year IS NOT NULL
