, flagged AS (SELECT year, member, trim(regexp_replace(roles, '[\[\]'']', '', 'g')) AS rc FROM valid WHERE roles IS NOT NULL),
held AS (
  SELECT year, member, 'minister' AS office, count(*) AS speeches FROM flagged WHERE starts_with(rc, 'υπουργος') GROUP BY year, member
  UNION ALL
  SELECT year, member, 'deputy_minister' AS office, count(*) AS speeches FROM flagged WHERE starts_with(rc, 'υφυπουργος') GROUP BY year, member),
g AS (SELECT year, member, member_gender FROM (
        SELECT year, member, member_gender, row_number() OVER (PARTITION BY year, member ORDER BY count(*) DESC, member_gender) AS r
        FROM valid WHERE member_gender IS NOT NULL GROUP BY year, member, member_gender) WHERE r = 1)
SELECT h.year, h.member, h.office, g.member_gender, h.speeches FROM held h LEFT JOIN g USING (year, member)
