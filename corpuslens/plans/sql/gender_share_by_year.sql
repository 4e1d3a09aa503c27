, pairs AS (SELECT DISTINCT year, member, member_gender FROM valid WHERE member_gender IS NOT NULL),
counted AS (SELECT year, member_gender, count(*) AS members FROM pairs GROUP BY year, member_gender)
SELECT year, member_gender, members, round(members / sum(members) OVER (PARTITION BY year), 3) * 100 AS pct FROM counted
