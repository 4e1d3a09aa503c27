SELECT s.raw_name, m.member_name AS canonical, s.rows, coalesce(s.raw_name = m.member_name, false) AS exact_match
FROM (SELECT member_name AS raw_name, count(*) AS rows FROM speeches WHERE member_name IS NOT NULL GROUP BY member_name) s
LEFT JOIN members m ON upper(trim(regexp_replace(s.raw_name, '\s+', ' ', 'g'))) = m.member_name
