, stats AS (SELECT term, count(*) AS ctf FROM terms GROUP BY term),
vocab AS (SELECT term, row_number() OVER (ORDER BY ctf DESC, term) - 1 AS term_index FROM stats)
SELECT t.speech_id, CAST(v.term_index AS INTEGER) AS term_index, count(*) AS count
FROM terms t JOIN vocab v USING (term) WHERE v.term_index < 100000
GROUP BY t.speech_id, v.term_index
