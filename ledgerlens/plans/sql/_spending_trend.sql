-- uses: pieces
SELECT username, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS spend
FROM pieces WHERE date IS NOT NULL AND category <> 'Income' GROUP BY ALL
