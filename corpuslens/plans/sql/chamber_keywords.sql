, counts AS (SELECT year, term, count(*) AS tf FROM vterms GROUP BY year, term),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
ny AS (SELECT count(DISTINCT year) AS y FROM valid),
weighted AS (SELECT c.year, c.term, c.tf, c.tf * ln((ny.y + 1.0) / (d.df + 1.0)) AS weight
             FROM counts c JOIN dfs d USING (term), ny)
SELECT year, CAST(rank AS INTEGER) AS rank, term, tf, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY weight DESC, term) AS rank FROM weighted WHERE weight > 0)
WHERE rank <= 20
