-- uses: typed_ledger, imported
WITH payees AS (
  SELECT DISTINCT lower(regexp_replace(account_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS payee FROM typed_ledger
), known AS (
  SELECT payee, '(^|[^\p{L}\p{M}\p{Nd}])(' || regexp_escape(payee) || ')($|[^\p{L}\p{M}\p{Nd}])' AS pattern
  FROM payees WHERE payee <> '' AND payee NOT IN ('debit card', 'credit card', 'unknown')
), wanted AS (
  SELECT *, lower(description) AS text FROM imported WHERE account_name IN ('Debit Card', 'Credit Card', 'Unknown')
), near AS MATERIALIZED (
  SELECT t.text, k.payee, k.pattern FROM (SELECT DISTINCT text FROM wanted) t JOIN known k ON contains(t.text, k.payee)
), found AS (
  SELECT text, payee, strpos(text, regexp_extract(text, pattern)) + length(regexp_extract(text, pattern, 1)) AS place
  FROM near WHERE regexp_matches(text, pattern)
), best AS (
  SELECT text, arg_max(payee, (length(payee), -place)) AS payee FROM found GROUP BY text
)
SELECT w.upload_id, w.row_no, w.username, w.account_name, b.payee FROM wanted w LEFT JOIN best b USING (text)
