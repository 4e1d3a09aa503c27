, counts AS (SELECT member, term, count(*) AS tf FROM vterms GROUP BY member, term),
ms AS (SELECT count(DISTINCT member) AS m FROM counts),
stats AS (SELECT term, count(*) AS df, sum(tf) AS occ FROM counts GROUP BY term),
vocab AS (SELECT term, df FROM (
            SELECT s.*, row_number() OVER (ORDER BY occ DESC, term) AS vr FROM stats s, ms WHERE s.df <= ms.m * 0.4)
          WHERE vr <= 70000),
weighted AS (SELECT c.member, c.term, c.tf * ln((ms.m + 1.0) / (v.df + 1.0)) AS weight
             FROM counts c JOIN vocab v USING (term), ms)
SELECT member, CAST(rank AS INTEGER) AS rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY member ORDER BY weight DESC, term) AS rank FROM weighted)
WHERE rank <= 15
