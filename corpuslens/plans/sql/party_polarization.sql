, said AS (SELECT year, political_party AS party, member, term, count(*) AS n FROM vterms
           WHERE political_party IS NOT NULL AND political_party <> '' GROUP BY ALL),
of_member AS (SELECT year, party, member, sum(n) AS n FROM said GROUP BY ALL),
of_party AS (SELECT year, party, sum(n) AS n, count(*) AS members FROM of_member GROUP BY ALL HAVING count(*) > 1),
of_term AS (SELECT year, party, term, sum(n) AS n FROM said GROUP BY ALL),
shares AS (
  SELECT s.year, s.party, q.party AS other, s.member, s.n, (o.n - s.n) / (p.n - m.n) AS x, coalesce(t.n, 0) / q.n AS y
  FROM said s JOIN of_member m USING (year, party, member) JOIN of_party p USING (year, party) JOIN of_term o USING (year, party, term)
  JOIN of_party q ON q.year = s.year AND q.party <> s.party
  LEFT JOIN of_term t ON t.year = s.year AND t.party = q.party AND t.term = s.term),
member_scores AS (
  SELECT year, party, other, member, sum(n * CASE WHEN x + y > 0 THEN x / (x + y) ELSE 0.5 END) / sum(n) AS score
  FROM shares GROUP BY ALL),
party_scores AS (SELECT year, party, other, count(*) AS members, avg(score) AS score FROM member_scores GROUP BY ALL)
SELECT a.year, a.party AS party_1, a.other AS party_2, a.members AS members_1, b.members AS members_2,
       (a.score + b.score) / 2 AS polarization
FROM party_scores a JOIN party_scores b ON a.year = b.year AND a.party = b.other AND a.other = b.party
WHERE a.party < a.other
