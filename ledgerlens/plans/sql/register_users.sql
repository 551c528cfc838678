SELECT DISTINCT username, false AS is_new FROM app_users
UNION ALL
SELECT DISTINCT s.username, true
FROM user_signups s
WHERE NOT regexp_full_match(s.username, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*')
  AND s.username NOT IN (SELECT username FROM app_users)
