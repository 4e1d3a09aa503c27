, unnamed AS (
  SELECT speech_id, year(strptime(sitting_date, '%d/%m/%Y')) AS year, nullif(trim(political_party), '') AS party,
         nullif(trim(member_region), '') AS region, nullif(lower(trim(member_gender)), '') AS gender, nullif(trim(roles), '') AS roles, speech
  FROM speeches
  WHERE (member_name IS NULL OR regexp_replace(member_name, '\s', '', 'g') = '')
    AND regexp_replace(speech, '\s', '', 'g') <> '' AND regexp_full_match(sitting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(sitting_date, '%d/%m/%Y') IS NOT NULL),
candidates AS (
  SELECT DISTINCT u.speech_id, v.member FROM unnamed u JOIN valid v ON u.year = v.year
   AND coalesce(u.party = v.political_party, u.party IS NULL) AND coalesce(u.region = v.member_region, u.region IS NULL)
   AND coalesce(u.gender = v.member_gender, u.gender IS NULL) AND coalesce(u.roles = v.roles, u.roles IS NULL)),
asked AS (
  SELECT speech_id, term, count(*) AS n FROM (
    SELECT speech_id, unnest(string_split_regex(replace(lower(strip_accents(speech)), 'ς', 'σ'), '[^\p{L}]+')) AS term FROM unnamed)
  WHERE length(term) >= 4 AND term NOT IN (SELECT word FROM stop WHERE word <> '') GROUP BY ALL),
said AS (SELECT member, term, count(*) AS c FROM vterms GROUP BY ALL),
totals AS (SELECT member, sum(c) AS n FROM said GROUP BY ALL),
vocabulary AS (SELECT count(DISTINCT term) AS v FROM (SELECT term FROM said UNION ALL SELECT term FROM asked)),
scores AS (
  SELECT x.speech_id, x.member, count(a.term) AS terms, coalesce(sum(a.n * ln((coalesce(s.c, 0) + 1) / (coalesce(t.n, 0) + v))), 0) AS score
  FROM candidates x CROSS JOIN vocabulary LEFT JOIN asked a USING (speech_id) LEFT JOIN totals t ON t.member = x.member
  LEFT JOIN said s ON s.member = x.member AND s.term = a.term GROUP BY ALL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY speech_id) AS candidates, row_number() OVER w AS place, score - lead(score) OVER w AS ahead
  FROM scores WINDOW w AS (PARTITION BY speech_id ORDER BY round(score, 7) DESC, member))
SELECT u.speech_id, CAST(u.year AS INTEGER) AS year, coalesce(candidates, 0) AS candidates,
       CASE WHEN candidates = 1 OR terms > 0 THEN member END AS member, CASE WHEN terms > 0 THEN ahead END AS lead
FROM unnamed u LEFT JOIN ranked r ON r.speech_id = u.speech_id AND place = 1
