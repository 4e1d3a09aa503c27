, nt AS (SELECT speech_id, count(*) AS n FROM terms GROUP BY speech_id)
SELECT v.year, count(DISTINCT v.sitting_date) AS sittings, count(*) AS speeches, count(DISTINCT v.member) AS members,
       CAST(sum(coalesce(nt.n, 0)) AS BIGINT) AS terms, CAST(sum(length(v.speech)) AS BIGINT) AS chars
FROM valid v LEFT JOIN nt USING (speech_id) GROUP BY v.year
