SELECT member, year, count(*) AS speeches,
       length(string_agg(speech, chr(10) ORDER BY sitting_date, speech_id)) AS chars,
       string_agg(speech, chr(10) ORDER BY sitting_date, speech_id) AS document
FROM valid GROUP BY member, year
