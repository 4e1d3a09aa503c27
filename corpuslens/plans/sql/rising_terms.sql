, counts AS (SELECT year, term, count(*) AS c FROM vterms GROUP BY year, term),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM (SELECT DISTINCT year FROM valid)),
sides AS (
  SELECT y.year, c.term, c.c AS c_a, 0 AS c_b FROM counts c JOIN years y ON c.year = y.year WHERE y.prev_year IS NOT NULL
  UNION ALL
  SELECT y.year, c.term, 0 AS c_a, c.c AS c_b FROM counts c JOIN years y ON c.year = y.prev_year),
merged AS (SELECT year, term, sum(c_a) AS count_year, sum(c_b) AS count_prev FROM sides GROUP BY year, term),
stats AS (SELECT *, sum(count_year) OVER (PARTITION BY year) AS n_a, sum(count_prev) OVER (PARTITION BY year) AS n_b,
                 count(*) OVER (PARTITION BY year) AS v FROM merged),
scored AS (SELECT year, term, count_year, count_prev,
                  CAST((count_year + 1) * (n_b + v) AS DOUBLE) / CAST((count_prev + 1) * (n_a + v) AS DOUBLE) AS ratio
           FROM stats WHERE n_a > 0 AND n_b > 0)
SELECT year, direction, CAST(rank AS INTEGER) AS rank, term, count_year, count_prev, ln(ratio) AS change FROM (
  SELECT *, 'rising' AS direction, row_number() OVER (PARTITION BY year ORDER BY ratio DESC, term) AS rank FROM scored
  UNION ALL
  SELECT *, 'falling' AS direction, row_number() OVER (PARTITION BY year ORDER BY ratio ASC, term) AS rank FROM scored)
WHERE rank <= 20
