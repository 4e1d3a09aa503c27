SELECT speech_id, term, count(*) AS tf FROM terms GROUP BY speech_id, term
