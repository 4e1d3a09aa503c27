, counts AS (SELECT year, member AS key, term, count(*) AS tf FROM vterms GROUP BY year, member, term),
ms AS (SELECT year, count(DISTINCT key) AS m FROM counts GROUP BY year),
dfs AS (SELECT year, term, count(*) AS df FROM counts GROUP BY year, term),
wt AS (SELECT c.year, c.key, c.term, c.tf * ln((ms.m + 1.0) / (d.df + 1.0)) AS w
       FROM counts c JOIN dfs d USING (year, term) JOIN ms USING (year)),
norms AS (SELECT year, key, sqrt(sum(w * w)) AS nrm FROM wt GROUP BY year, key HAVING sqrt(sum(w * w)) > 0),
u AS (SELECT wt.year, wt.key, wt.term, wt.w / n.nrm AS w FROM wt JOIN norms n USING (year, key) WHERE wt.w <> 0),
pairs AS (SELECT a.year, a.key AS key_1, b.key AS key_2, sum(a.w * b.w) AS cosine
          FROM u a JOIN u b ON a.year = b.year AND a.term = b.term AND a.key < b.key GROUP BY 1, 2, 3 HAVING sum(a.w * b.w) > 0)
SELECT year, CAST(rank AS INTEGER) AS rank, member_1, member_2, cosine FROM (
  SELECT year, key_1 AS member_1, key_2 AS member_2, least(cosine, 1.0) AS cosine,
         row_number() OVER (PARTITION BY year ORDER BY cosine DESC, key_1, key_2) AS rank FROM pairs)
WHERE rank <= 10
