, stats AS (SELECT term, count(*) AS ctf, count(DISTINCT speech_id) AS df FROM terms GROUP BY term)
SELECT term, ctf, df, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY ctf DESC, term) AS rank FROM stats)
WHERE rank <= 100000
