SELECT speech_id, member, year, problem FROM (
  SELECT v.speech_id, v.member, v.year,
         CASE WHEN m.member_name IS NULL THEN 'not_in_roster'
              WHEN v.year < m.first_year OR v.year > m.last_year THEN 'outside_service' END AS problem
  FROM valid v LEFT JOIN members m ON v.member = m.member_name)
WHERE problem IS NOT NULL
