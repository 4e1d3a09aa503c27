, nt AS (SELECT speech_id, count(*) AS n FROM terms GROUP BY speech_id),
c AS (SELECT v.year, v.member, count(*) AS speeches, CAST(sum(coalesce(nt.n, 0)) AS BIGINT) AS terms
      FROM valid v LEFT JOIN nt USING (speech_id) GROUP BY v.year, v.member)
SELECT year, CAST(rank AS INTEGER) AS rank, member, speeches, terms, term_share FROM (
  SELECT *, terms / sum(terms) OVER (PARTITION BY year) AS term_share,
         row_number() OVER (PARTITION BY year ORDER BY terms DESC, speeches DESC, member) AS rank FROM c)
WHERE rank <= 25
