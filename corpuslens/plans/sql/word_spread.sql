, used AS (SELECT DISTINCT t.term, v.political_party AS party, v.member, v.sitting_date FROM terms t JOIN valid v USING (speech_id)
           WHERE v.political_party IS NOT NULL AND v.political_party <> ''),
firsts AS (SELECT term, party, min(sitting_date) AS first_date FROM used GROUP BY ALL)
SELECT term, party, first_date,
       (SELECT list_sort(list(member)) FROM used u WHERE u.term = f.term AND u.party = f.party AND u.sitting_date = f.first_date) AS first_members,
       CAST(dense_rank() OVER (PARTITION BY term ORDER BY first_date) AS INTEGER) AS place,
       CAST(first_date - min(first_date) OVER (PARTITION BY term) AS INTEGER) AS days_behind
FROM firsts f
