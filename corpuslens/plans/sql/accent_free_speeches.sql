SELECT speech_id, strip_accents(speech) AS plain FROM valid
