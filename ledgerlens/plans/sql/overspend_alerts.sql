-- uses: overview
SELECT username, year, month, category, spent, budget,
       spent - CAST(trunc(budget) AS BIGINT) AS overspend,
       CAST(row_number() OVER (PARTITION BY username, year, month
                               ORDER BY spent - CAST(trunc(budget) AS BIGINT) DESC, category) AS INTEGER) AS spend_rank
FROM overview
WHERE budget <> 0 AND status = 'Exceeding Budget'
