, nt AS (SELECT speech_id, count(*) AS n FROM terms GROUP BY speech_id),
s AS (SELECT v.year, v.member_gender, coalesce(nt.n, 0) AS n FROM valid v LEFT JOIN nt USING (speech_id) WHERE v.member_gender IS NOT NULL),
c AS (SELECT year, member_gender, count(*) AS speeches, sum(n) AS terms FROM s GROUP BY year, member_gender)
SELECT year, member_gender, speeches, CAST(terms AS BIGINT) AS terms,
       speeches / sum(speeches) OVER (PARTITION BY year) AS speech_share,
       CASE WHEN sum(terms) OVER (PARTITION BY year) > 0 THEN terms / sum(terms) OVER (PARTITION BY year) END AS term_share
FROM c
