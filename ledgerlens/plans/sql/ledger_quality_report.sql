-- uses: typed_ledger
WITH flags AS (
  SELECT r.username, t.date, t.amount, t.tags, r.amount AS raw_amount, r.file_header
  FROM ledger_lines r JOIN typed_ledger t ON t.line_id = r.line_id
), repeats AS (
  SELECT username, CAST(sum(n - 1) AS BIGINT) AS repeated FROM (
    SELECT username, count(*) AS n FROM ledger_lines
    GROUP BY username, date, account_name, description, amount, direction, entry_category, payment_method, tags
  ) AS c GROUP BY username
)
SELECT f.username, count(*) AS lines,
       count(*) FILTER (WHERE f.date IS NULL) AS undated,
       count(*) FILTER (WHERE NOT regexp_full_match(coalesce(f.raw_amount, ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*') AND f.amount IS NULL) AS bad_amount,
       count(*) FILTER (WHERE f.tags IS NULL) AS untagged,
       count(*) FILTER (WHERE NOT contains(f.file_header, 'Account Name')) AS legacy,
       any_value(r.repeated) AS repeated
FROM flags f JOIN repeats r ON r.username = f.username
GROUP BY f.username
