, nt AS (SELECT speech_id, count(*) AS n FROM terms GROUP BY speech_id),
s AS (SELECT v.year, CASE WHEN v.political_party IS NULL OR v.political_party = '' THEN '(none)' ELSE v.political_party END AS party,
             coalesce(nt.n, 0) AS n FROM valid v LEFT JOIN nt USING (speech_id)),
c AS (SELECT year, party, count(*) AS speeches, sum(n) AS terms FROM s GROUP BY year, party)
SELECT year, party, speeches, CAST(terms AS BIGINT) AS terms,
       speeches / sum(speeches) OVER (PARTITION BY year) AS speech_share,
       CASE WHEN sum(terms) OVER (PARTITION BY year) > 0 THEN terms / sum(terms) OVER (PARTITION BY year) END AS term_share
FROM c
