-- Shared definitions: checked raw rows, valid speeches, stop words and the term stream.
checked AS (
  SELECT *,
    CASE
      WHEN member_name IS NULL OR regexp_replace(member_name, '\s', '', 'g') = '' THEN 'missing_member'
      WHEN speech IS NULL OR regexp_replace(speech, '\s', '', 'g') = '' THEN 'missing_speech'
      WHEN sitting_date IS NULL OR NOT regexp_full_match(sitting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           OR try_strptime(sitting_date, '%d/%m/%Y') IS NULL THEN 'bad_date'
    END AS pre_reason,
    row_number() OVER (
      PARTITION BY member_name, sitting_date, parliamentary_period, parliamentary_sitting,
                   political_party, member_region, roles, member_gender, speech
      ORDER BY ingested_at, speech_id) AS copy_rank
  FROM speeches
),
classified AS (
  SELECT *, coalesce(pre_reason, CASE WHEN copy_rank > 1 THEN 'redelivered' END) AS reason FROM checked
),
valid AS (
  SELECT speech_id,
         upper(trim(regexp_replace(member_name, '\s+', ' ', 'g'))) AS member,
         CAST(strptime(sitting_date, '%d/%m/%Y') AS DATE) AS sitting_date,
         CAST(year(strptime(sitting_date, '%d/%m/%Y')) AS INTEGER) AS year,
         trim(political_party) AS political_party,
         trim(member_region) AS member_region,
         trim(roles) AS roles,
         lower(trim(member_gender)) AS member_gender,
         speech, ingested_at
  FROM classified WHERE reason IS NULL
),
stop AS (
  SELECT DISTINCT replace(lower(strip_accents(trim(
           regexp_replace(regexp_replace(line, '[\r\n]+$', ''), '[''",\s]+$', '')))), 'ς', 'σ') AS word
  FROM stopword_lines
),
pieces AS (
  SELECT speech_id, unnest(p) AS term, generate_subscripts(p, 1) AS piece_no
  FROM (SELECT speech_id,
               list_filter(string_split_regex(replace(lower(strip_accents(speech)), 'ς', 'σ'), '[^\p{L}]+'),
                           lambda x: length(x) >= 4) AS p
        FROM valid)
),
terms AS (
  SELECT speech_id, term, row_number() OVER (PARTITION BY speech_id ORDER BY piece_no) AS position
  FROM pieces WHERE term NOT IN (SELECT word FROM stop WHERE word <> '')
),
vterms AS (
  SELECT t.speech_id, t.term, t.position, v.member, v.year, v.political_party, v.member_gender
  FROM terms t JOIN valid v USING (speech_id)
)
