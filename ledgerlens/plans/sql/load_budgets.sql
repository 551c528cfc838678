-- uses: budgets
SELECT username, year, month, category, budget FROM budgets
