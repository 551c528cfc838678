-- uses: spend_months, budgets
SELECT b.username, b.year, b.month, b.category, b.budget
FROM budgets b
WHERE NOT EXISTS (
  SELECT 1 FROM spend_months s
  WHERE s.username = b.username AND s.year = b.year AND s.month = b.month AND s.category = b.category)
