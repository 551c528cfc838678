-- uses: backfilled
WITH placed AS (
  SELECT b.*,
         row_number() OVER (PARTITION BY b.username ORDER BY b.date, r.line_no, b.line_id) AS position,
         row_number() OVER (PARTITION BY b.username, b.account_name ORDER BY b.date, r.line_no, b.line_id) AS in_account
  FROM backfilled b JOIN ledger_lines r USING (line_id)
  WHERE b.date IS NOT NULL
)
SELECT line_id, username, position, (position + 49) // 50 AS page,
       CASE WHEN account_name IS NOT NULL THEN (in_account + 49) // 50 END AS account_page,
       date, account_name, description, amount AS amount_inr, direction, entry_category, payment_method,
       coalesce(tags, '') AS tags
FROM placed
