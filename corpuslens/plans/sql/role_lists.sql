SELECT roles, roles_clean,
       list_transform(regexp_extract_all(roles, '''([^'']*)''', 1), lambda x: trim(x)) AS role_list,
       roles_clean = 'βουλευτης' AS plain_member,
       starts_with(roles_clean, 'υπουργος') AS minister,
       starts_with(roles_clean, 'υφυπουργος') AS deputy_minister,
       rows
FROM (SELECT roles, trim(regexp_replace(roles, '[\[\]'']', '', 'g')) AS roles_clean, count(*) AS rows
      FROM speeches WHERE roles IS NOT NULL GROUP BY roles)
