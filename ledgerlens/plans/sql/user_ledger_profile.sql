-- uses: typed_ledger
WITH names AS (
  SELECT username FROM ledger_lines UNION SELECT username FROM stmt_cells
  UNION SELECT username FROM manual_entries UNION SELECT username FROM app_users
)
SELECT n.username,
       coalesce((SELECT count(*) FROM typed_ledger t WHERE t.username = n.username), 0) AS lines,
       (SELECT min(date) FROM typed_ledger t WHERE t.username = n.username) AS first_date,
       (SELECT max(date) FROM typed_ledger t WHERE t.username = n.username) AS last_date,
       coalesce((SELECT count(DISTINCT upload_id) FROM stmt_cells s WHERE s.username = n.username), 0) AS uploads,
       coalesce((SELECT count(DISTINCT entry_id) FROM manual_entries e WHERE e.username = n.username), 0) AS entries,
       EXISTS (SELECT 1 FROM app_users a WHERE a.username = n.username) AS listed
FROM names n
