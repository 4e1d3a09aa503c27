, counts AS (SELECT member AS key, term, count(*) AS tf FROM vterms  GROUP BY member, term),
ms AS (SELECT count(DISTINCT key) AS m FROM counts),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
wt AS (SELECT c.key, c.term, c.tf * ln((ms.m + 1.0) / (d.df + 1.0)) AS w FROM counts c JOIN dfs d USING (term), ms),
norms AS (SELECT key, sqrt(sum(w * w)) AS nrm FROM wt GROUP BY key HAVING sqrt(sum(w * w)) > 0),
u AS (SELECT wt.key, wt.term, wt.w / n.nrm AS w FROM wt JOIN norms n USING (key) WHERE wt.w <> 0),
pairs AS (SELECT a.key AS key_1, b.key AS key_2, sum(a.w * b.w) AS cosine
          FROM u a JOIN u b ON a.term = b.term AND a.key < b.key GROUP BY 1, 2 HAVING sum(a.w * b.w) > 0)
, both_dirs AS (SELECT key_1 AS member, key_2 AS neighbor, least(cosine, 1.0) AS cosine FROM pairs
                  UNION ALL SELECT key_2, key_1, least(cosine, 1.0) FROM pairs)
SELECT member, CAST(rank AS INTEGER) AS rank, neighbor, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY member ORDER BY cosine DESC, neighbor) AS rank FROM both_dirs)
WHERE rank <= 5
