-- uses: typed_ledger, imported
WITH names AS (
  SELECT regexp_replace(regexp_replace(lower(account_name), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g') AS name, count(*) AS lines
  FROM (SELECT account_name FROM typed_ledger UNION ALL SELECT account_name FROM imported) AS a
  WHERE account_name IS NOT NULL GROUP BY 1
), slips AS (
  SELECT n.name, arg_min(o.name, (-o.lines, levenshtein(n.name, o.name), o.name)) AS payee
  FROM names n JOIN names o ON o.lines >= 10 * n.lines AND least(length(n.name), length(o.name)) >= 8
   AND abs(length(n.name) - length(o.name)) <= 2
   AND levenshtein(n.name, o.name) <= CASE WHEN least(length(n.name), length(o.name)) >= 12 THEN 2 ELSE 1 END
  GROUP BY n.name
)
SELECT n.name, coalesce(s5.payee, s4.payee, s3.payee, s2.payee, s1.payee, n.name) AS payee, n.lines
FROM names n
LEFT JOIN slips s1 ON s1.name = n.name
LEFT JOIN slips s2 ON s2.name = s1.payee
LEFT JOIN slips s3 ON s3.name = s2.payee
LEFT JOIN slips s4 ON s4.name = s3.payee
LEFT JOIN slips s5 ON s5.name = s4.payee
WHERE n.name <> ''
