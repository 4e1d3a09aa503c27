, per_term AS (SELECT year, term, count(*) AS n FROM vterms GROUP BY year, term)
SELECT CAST(year AS INTEGER) AS year, greek_stem(term) AS stem, sum(n) AS occurrences, count(*) AS terms
FROM per_term GROUP BY year, greek_stem(term)
