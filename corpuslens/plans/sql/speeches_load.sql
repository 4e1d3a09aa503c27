SELECT speech_id, member, sitting_date, year, political_party, member_region, roles, member_gender, speech, ingested_at
FROM valid
