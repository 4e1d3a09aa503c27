, titled AS (SELECT DISTINCT member, sitting_date, trim(unnest(regexp_extract_all(roles, '''([^'']*)''', 1))) AS title FROM valid),
days AS (SELECT member, sitting_date, title, dense_rank() OVER (PARTITION BY member ORDER BY sitting_date) AS day FROM titled WHERE title <> ''),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY member, title ORDER BY sitting_date) AS run FROM days),
spells AS (SELECT member, title, min(sitting_date) AS first_date, max(sitting_date) AS last_date FROM runs GROUP BY member, title, run)
SELECT v.speech_id, s.title AS office, v.member, v.member_gender, s.first_date AS since,
       coalesce(list_contains(list_transform(regexp_extract_all(v.roles, '''([^'']*)''', 1), lambda x: trim(x)), s.title), false) AS recorded
FROM valid v JOIN spells s ON s.member = v.member AND v.sitting_date BETWEEN s.first_date AND s.last_date
WHERE s.title <> 'βουλευτης'
