, pp AS (SELECT member, political_party AS party, min(year) AS first_year, max(year) AS last_year, count(*) AS speeches
         FROM valid WHERE political_party IS NOT NULL AND political_party <> '' GROUP BY member, political_party)
SELECT member, party, first_year, last_year, speeches, parties FROM (
  SELECT *, count(*) OVER (PARTITION BY member) AS parties FROM pp) WHERE parties >= 2
