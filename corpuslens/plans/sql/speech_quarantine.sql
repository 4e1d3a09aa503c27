SELECT speech_id, reason, sitting_date AS raw_sitting_date, ingested_at FROM classified WHERE reason IS NOT NULL
