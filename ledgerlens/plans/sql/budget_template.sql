-- uses: spend_months, budgets
SELECT s.username, s.year, s.month, s.category,
       CAST(coalesce(b.budget, 0) AS DECIMAL(18,2)) AS budget,
       CASE WHEN make_date(s.year, s.month, 1) = date_trunc('month', current_date) THEN 'current'
            WHEN make_date(s.year, s.month, 1) < date_trunc('month', current_date) THEN 'previous'
            ELSE 'future' END AS period_status,
       make_date(s.year, s.month, 1) = date_trunc('month', current_date) AS editable
FROM spend_months s
LEFT JOIN budgets b
  ON s.username = b.username AND s.year = b.year AND s.month = b.month AND s.category = b.category
