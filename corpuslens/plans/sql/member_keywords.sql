, counts AS (SELECT member, year, term, count(*) AS tf FROM vterms GROUP BY member, year, term),
stats AS (SELECT year, term, count(*) AS df, sum(tf) AS occ FROM counts GROUP BY year, term),
vocab AS (
  SELECT year, term FROM (
    SELECT year, term, row_number() OVER (PARTITION BY year ORDER BY occ DESC, term) AS vr
    FROM stats WHERE df <= 10)
  WHERE vr <= 100000)
SELECT member, year, CAST(rank AS INTEGER) AS rank, term, tf FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.member, c.year ORDER BY c.tf DESC, c.term) AS rank
  FROM counts c JOIN vocab v USING (year, term))
WHERE rank <= 20
