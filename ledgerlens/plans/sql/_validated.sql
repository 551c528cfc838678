-- uses: resolved
SELECT e.entry_id, e.username, e.submitted_at,
       CASE WHEN e.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       e.reason AS reject_reason, e.d AS date, e.account_name, e.description, e.amt AS amount,
       e.direction, coalesce(r.category, 'Uncategorized') AS entry_category, e.payment_method,
       nullif(e.tags, '') AS tags
FROM (
  SELECT *,
         CASE WHEN coalesce(account_name, '') = '' THEN 'account'
              WHEN amt IS NULL OR amt = 0 THEN 'amount'
              WHEN d IS NULL THEN 'date'
              WHEN coalesce(description, '') = '' THEN 'description'
              WHEN coalesce(direction NOT IN ('Income', 'Expense'), true) THEN 'direction'
              WHEN coalesce(payment_method NOT IN ('Cash', 'UPI', 'Credit Card', 'Debit Card', 'Bank Transfer'), true) THEN 'payment_method'
         END AS reason
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS DECIMAL(18,2)) END AS amt,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date, 1, 4) <> '0000'
                THEN TRY_CAST(date AS DATE) END AS d
    FROM (
      SELECT DISTINCT ON (entry_id) *,
             regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS a,
             lower(regexp_replace(tags, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS tag_lookup
      FROM manual_entries
    ) AS u
  ) AS p
) AS e
LEFT JOIN resolved r ON e.tag_lookup = r.tag_key
