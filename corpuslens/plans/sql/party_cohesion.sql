, counts AS (SELECT member AS key, term, count(*) AS tf FROM vterms  GROUP BY member, term),
ms AS (SELECT count(DISTINCT key) AS m FROM counts),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
wt AS (SELECT c.key, c.term, c.tf * ln((ms.m + 1.0) / (d.df + 1.0)) AS w FROM counts c JOIN dfs d USING (term), ms),
norms AS (SELECT key, sqrt(sum(w * w)) AS nrm FROM wt GROUP BY key HAVING sqrt(sum(w * w)) > 0),
u AS (SELECT wt.key, wt.term, wt.w / n.nrm AS w FROM wt JOIN norms n USING (key) WHERE wt.w <> 0),
pairs AS (SELECT a.key AS key_1, b.key AS key_2, sum(a.w * b.w) AS cosine
          FROM u a JOIN u b ON a.term = b.term AND a.key < b.key GROUP BY 1, 2 HAVING sum(a.w * b.w) > 0)
, pc AS (SELECT member, political_party AS party, count(*) AS n FROM valid
            WHERE political_party IS NOT NULL AND political_party <> '' GROUP BY member, political_party),
labels AS (SELECT l.member, l.party FROM (
             SELECT member, party, row_number() OVER (PARTITION BY member ORDER BY n DESC, party) AS r FROM pc) l
           WHERE l.r = 1 AND l.member IN (SELECT DISTINCT key FROM counts)),
total AS (SELECT count(*) AS t FROM labels),
sizes AS (SELECT party, count(*) AS members FROM labels GROUP BY party),
lp AS (SELECT p.cosine, a.party AS p1, b.party AS p2 FROM pairs p JOIN labels a ON p.key_1 = a.member JOIN labels b ON p.key_2 = b.member),
within AS (SELECT p1 AS party, sum(least(cosine, 1.0)) AS s FROM lp WHERE p1 = p2 GROUP BY p1),
outside AS (SELECT party, sum(c) AS s FROM (SELECT p1 AS party, least(cosine, 1.0) AS c FROM lp WHERE p1 <> p2
                                           UNION ALL SELECT p2, least(cosine, 1.0) FROM lp WHERE p1 <> p2) GROUP BY party)
SELECT z.party, z.members,
       CASE WHEN z.members >= 2 THEN coalesce(w.s, 0.0) / (z.members * (z.members - 1) / 2.0) END AS within_mean,
       CASE WHEN total.t - z.members > 0 THEN coalesce(o.s, 0.0) / (z.members * (total.t - z.members)) END AS outside_mean
FROM sizes z LEFT JOIN within w USING (party) LEFT JOIN outside o USING (party), total
