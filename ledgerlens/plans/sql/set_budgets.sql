-- uses: spend_months, budgets
WITH counted AS (
  SELECT * FROM budget_submissions
  WHERE year = year(CAST(timezone('UTC', submitted_at) AS DATE))
    AND month = month(CAST(timezone('UTC', submitted_at) AS DATE))
), edited AS (
  SELECT DISTINCT username, year, month FROM counted
), typed AS (
  SELECT username, year, month, category,
         arg_max(budget_text, (epoch_us(submitted_at), submission_id)) AS typed
  FROM counted
  WHERE regexp_full_match(budget_text, '([0-9]+\.?[0-9]*|\.[0-9]+)')
  GROUP BY username, year, month, category
)
SELECT b.username, b.year, b.month, b.category, b.budget
FROM budgets b
WHERE NOT EXISTS (SELECT 1 FROM edited e WHERE e.username = b.username AND e.year = b.year AND e.month = b.month)
UNION ALL
SELECT s.username, s.year, s.month, s.category,
       CAST(coalesce(TRY_CAST(t.typed AS DECIMAL(18,2)), b.budget, 0) AS DECIMAL(18,2))
FROM spend_months s
JOIN edited e ON e.username = s.username AND e.year = s.year AND e.month = s.month
LEFT JOIN typed t ON t.username = s.username AND t.year = s.year AND t.month = s.month AND t.category = s.category
LEFT JOIN budgets b ON b.username = s.username AND b.year = s.year AND b.month = s.month AND b.category = s.category
