SELECT speech_id, CAST(line_no AS INTEGER) AS line_no, line
FROM (SELECT speech_id, unnest(l) AS line, generate_subscripts(l, 1) AS line_no
      FROM (SELECT speech_id, string_split_regex(speech, '\r?\n') AS l FROM valid))
WHERE regexp_replace(line, '\s', '', 'g') <> ''
