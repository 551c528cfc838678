-- uses: typed_ledger, validated, resolved
WITH all_rows AS (
  SELECT 'line:' || line_id AS id, username, date, amount, account_name, tags, NULL::TIMESTAMP AS recorded_at FROM typed_ledger
  UNION ALL
  SELECT 'entry:' || entry_id, username, date, amount, account_name, tags, submitted_at::TIMESTAMP FROM validated WHERE status = 'accepted'
), dated AS (
  SELECT *, date_trunc('month', date) + INTERVAL 1 MONTH AS close FROM all_rows WHERE date IS NOT NULL
), states AS (
  SELECT 'now' AS state, * FROM dated
  UNION ALL
  SELECT 'close', * FROM dated WHERE recorded_at IS NULL OR recorded_at < close
), assigned AS (
  SELECT s.state, s.id, arg_max(a.new_tags, (epoch_us(a.submitted_at), a.assignment_id)) AS new_tags
  FROM states s JOIN tag_assignments a
    ON a.username = s.username AND a.account_name = s.account_name AND a.year = year(s.date)
   AND (a.month IS NULL OR a.month = month(s.date)) AND (s.state = 'now' OR a.submitted_at::TIMESTAMP < s.close)
  WHERE s.tags IS NULL AND NOT regexp_full_match(coalesce(a.new_tags, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*')
  GROUP BY s.state, s.id
), tagged AS (
  SELECT s.*, coalesce(s.tags, a.new_tags) AS all_tags FROM states s LEFT JOIN assigned a USING (state, id)
), pieces AS (
  SELECT t.*, lower(regexp_replace(u.piece, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS tag
  FROM tagged t, unnest(CASE WHEN t.all_tags IS NULL THEN [NULL::VARCHAR] ELSE string_split(t.all_tags, ',') END) AS u(piece)
), sums AS (
  SELECT username, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         coalesce(category, 'Uncategorized') AS category,
         CAST(coalesce(sum(amount) FILTER (state = 'close'), 0) AS DECIMAL(18,2)) AS spend_at_close,
         CAST(coalesce(sum(amount) FILTER (state = 'now'), 0) AS DECIMAL(18,2)) AS spend_now
  FROM pieces p LEFT JOIN resolved r ON p.tag = r.tag_key
  GROUP BY ALL
)
SELECT *, CAST(spend_now - spend_at_close AS DECIMAL(18,2)) AS change FROM sums WHERE category <> 'Income'
