-- uses: pieces
SELECT username,
       CASE WHEN g_year = 1 THEN 'all' WHEN g_month = 1 THEN 'year' ELSE 'month' END AS period,
       year, month, g_category = 1 AS all_categories, category, g_method = 1 AS all_methods, payment_method, spend, lines
FROM (
  SELECT p.username, p.year, p.month, p.category, l.payment_method,
         grouping(p.year) AS g_year, grouping(p.month) AS g_month, grouping(p.category) AS g_category,
         grouping(l.payment_method) AS g_method,
         CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS spend, count(DISTINCT p.line_id) AS lines
  FROM pieces p JOIN typed_ledger l USING (line_id)
  WHERE p.category <> 'Income'
  GROUP BY GROUPING SETS (
    (p.username, p.year, p.month, p.category, l.payment_method), (p.username, p.year, p.month, p.category),
    (p.username, p.year, p.month, l.payment_method), (p.username, p.year, p.month),
    (p.username, p.year, p.category, l.payment_method), (p.username, p.year, p.category),
    (p.username, p.year, l.payment_method), (p.username, p.year),
    (p.username, p.category, l.payment_method), (p.username, p.category), (p.username, l.payment_method), (p.username))
) AS c
WHERE g_year = 1 OR year IS NOT NULL
