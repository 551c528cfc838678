-- uses: pieces
WITH lines AS (
  SELECT DISTINCT p.username, p.amount, year(p.date) * 12 + month(p.date) - 1 AS month,
         lower(regexp_replace(p.account_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS account
  FROM pieces p
  WHERE p.date IS NOT NULL AND p.amount > 0 AND p.account_name IS NOT NULL
    AND p.line_id NOT IN (SELECT line_id FROM pieces WHERE category = 'Income')
), near AS (
  SELECT DISTINCT a.username, a.account, a.amount, b.month
  FROM lines a JOIN lines b ON a.username = b.username AND a.account = b.account
  WHERE a.account <> '' AND abs(a.amount - b.amount) * 10 <= a.amount
), numbered AS (
  SELECT *, month - row_number() OVER (PARTITION BY username, account, amount ORDER BY month) AS start FROM near
), series AS (
  SELECT username, account, amount, count(*) AS months, min(month) AS first, max(month) AS last
  FROM numbered GROUP BY username, account, amount, start HAVING count(*) >= 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY username, account ORDER BY months DESC, last DESC, amount) AS place FROM series
)
SELECT username, account, months, make_date(first // 12, first % 12 + 1, 1) AS first_month,
       make_date(last // 12, last % 12 + 1, 1) AS last_month, amount
FROM ranked WHERE place = 1
