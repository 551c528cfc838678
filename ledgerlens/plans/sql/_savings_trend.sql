-- uses: pieces
SELECT username, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(coalesce(sum(CASE WHEN category = 'Income' THEN amount ELSE -amount END), 0) AS DECIMAL(18,2)) AS savings
FROM pieces WHERE date IS NOT NULL GROUP BY ALL
