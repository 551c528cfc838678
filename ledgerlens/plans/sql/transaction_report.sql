-- uses: backfilled
SELECT b.line_id, b.username, b.date, b.account_name, b.description, b.amount AS amount_inr, b.direction,
       b.entry_category, b.payment_method, coalesce(b.tags, '') AS tags
FROM backfilled b
JOIN (SELECT username, max(year) AS year FROM backfilled WHERE date IS NOT NULL GROUP BY username) AS d
  ON d.username = b.username AND d.year = b.year
WHERE b.date IS NOT NULL
