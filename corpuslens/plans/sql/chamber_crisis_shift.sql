, phases AS (SELECT phase, first_year, last_year FROM event_phases WHERE event_name = 'debt_crisis'),
comparisons AS (SELECT * FROM (VALUES ('during_vs_before', 'during', 'before'), ('after_vs_during', 'after', 'during'),
                                      ('after_vs_before', 'after', 'before')) t(comparison, phase_a, phase_b)),
counts AS (
  SELECT p.phase, t.term, count(*) AS c
  FROM vterms t JOIN phases p ON t.year BETWEEN p.first_year AND p.last_year
  
  GROUP BY p.phase, t.term),
sides AS (
  SELECT q.comparison, c.term, c.c AS c_a, 0 AS c_b FROM counts c JOIN comparisons q ON c.phase = q.phase_a
  UNION ALL
  SELECT q.comparison, c.term, 0 AS c_a, c.c AS c_b FROM counts c JOIN comparisons q ON c.phase = q.phase_b),
merged AS (SELECT comparison, term, sum(c_a) AS count_a, sum(c_b) AS count_b FROM sides GROUP BY comparison, term),
stats AS (SELECT *, sum(count_a) OVER g AS n_a, sum(count_b) OVER g AS n_b, count(*) OVER g AS v
          FROM merged WINDOW g AS (PARTITION BY comparison)),
scored AS (SELECT comparison, term, count_a, count_b,
                  CAST((count_a + 1) * (n_b + v) AS DOUBLE) / CAST((count_b + 1) * (n_a + v) AS DOUBLE) AS ratio
           FROM stats WHERE n_a > 0 AND n_b > 0)
SELECT comparison, direction, CAST(rank AS INTEGER) AS rank, term, count_a, count_b, ln(ratio) AS change FROM (
  SELECT *, 'rising' AS direction, row_number() OVER (PARTITION BY comparison ORDER BY ratio DESC, term) AS rank FROM scored
  UNION ALL
  SELECT *, 'falling' AS direction, row_number() OVER (PARTITION BY comparison ORDER BY ratio ASC, term) AS rank FROM scored)
WHERE rank <= 25
