SELECT year, term, count(DISTINCT member) AS members, count(DISTINCT political_party) AS parties,
       count(DISTINCT speech_id) AS speeches, count(*) AS occurrences
FROM vterms GROUP BY year, term
