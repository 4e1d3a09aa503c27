, counts AS (SELECT member, year, term, count(*) AS tf FROM vterms GROUP BY member, year, term),
dfs AS (SELECT year, term, count(*) AS df FROM counts GROUP BY year, term),
ms AS (SELECT year, count(DISTINCT member) AS m FROM counts GROUP BY year)
SELECT c.member, c.year, c.term, c.tf, c.tf * ln((ms.m + 1.0) / (d.df + 1.0)) AS weight
FROM counts c JOIN dfs d USING (year, term) JOIN ms USING (year)
