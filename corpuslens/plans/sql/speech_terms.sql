SELECT speech_id, CAST(position AS INTEGER) AS position, term FROM terms
