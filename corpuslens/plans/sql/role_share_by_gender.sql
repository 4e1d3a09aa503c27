, grain AS (SELECT DISTINCT year, member, member_gender, trim(regexp_replace(roles, '[\[\]'']', '', 'g')) AS rc
            FROM valid WHERE member_gender IS NOT NULL AND roles IS NOT NULL),
counted AS (
  SELECT year, member_gender,
         count(*) FILTER (WHERE rc <> 'βουλευτης') AS office,
         count(*) FILTER (WHERE starts_with(rc, 'υπουργος')) AS minister,
         count(*) FILTER (WHERE starts_with(rc, 'υφυπουργος')) AS deputy
  FROM grain GROUP BY year, member_gender),
tot AS (SELECT *, sum(office) OVER y AS t_o, sum(minister) OVER y AS t_m, sum(deputy) OVER y AS t_d
        FROM counted WINDOW y AS (PARTITION BY year))
SELECT year, member_gender,
       office, CASE WHEN t_o > 0 THEN round(office / t_o, 3) * 100 END AS office_pct,
       minister, CASE WHEN t_m > 0 THEN round(minister / t_m, 3) * 100 END AS minister_pct,
       deputy, CASE WHEN t_d > 0 THEN round(deputy / t_d, 3) * 100 END AS deputy_pct
FROM tot
