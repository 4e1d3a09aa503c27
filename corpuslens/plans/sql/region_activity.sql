SELECT year, coalesce(v.member_region, trim(m.member_region), '(unknown)') AS region,
       count(DISTINCT v.member) AS members, count(*) AS speeches
FROM valid v LEFT JOIN members m ON v.member = m.member_name
GROUP BY year, coalesce(v.member_region, trim(m.member_region), '(unknown)')
