-- uses: spend_months, budgets
SELECT s.username, s.year, s.month, s.category,
       CAST(trunc(s.spend) AS BIGINT) AS spent,
       CAST(coalesce(b.budget, 0) AS DECIMAL(18,2)) AS budget,
       CASE WHEN coalesce(b.budget, 0) = 0 THEN 'Budget is not set'
            ELSE CAST(CAST(trunc(b.budget) AS BIGINT) AS VARCHAR) END AS budget_label,
       CAST(trunc(coalesce(b.budget, 0)) AS BIGINT) - CAST(trunc(s.spend) AS BIGINT) AS remaining,
       CASE WHEN CAST(trunc(coalesce(b.budget, 0)) AS BIGINT) - CAST(trunc(s.spend) AS BIGINT) >= 0
            THEN 'Within Budget' ELSE 'Exceeding Budget' END AS status
FROM spend_months s
LEFT JOIN budgets b
  ON s.username = b.username AND s.year = b.year AND s.month = b.month AND s.category = b.category
