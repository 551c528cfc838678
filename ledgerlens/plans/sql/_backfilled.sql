-- uses: typed_ledger
SELECT l.line_id, l.username, l.year, l.month, l.date, l.account_name, l.description, l.amount, l.direction,
       l.entry_category, l.payment_method,
       CASE WHEN l.tags IS NULL AND w.new_tags IS NOT NULL THEN w.new_tags ELSE l.tags END AS tags,
       (l.tags IS NULL AND w.new_tags IS NOT NULL) AS backfilled
FROM typed_ledger l
LEFT JOIN (
  SELECT l2.line_id, arg_max(a.new_tags, (epoch_us(a.submitted_at), a.assignment_id)) AS new_tags
  FROM typed_ledger l2
  JOIN tag_assignments a
    ON a.username = l2.username AND a.account_name = l2.account_name AND a.year = l2.year
   AND (a.month IS NULL OR a.month = l2.month)
  WHERE l2.tags IS NULL AND NOT regexp_full_match(coalesce(a.new_tags, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*')
  GROUP BY l2.line_id
) AS w ON w.line_id = l.line_id
