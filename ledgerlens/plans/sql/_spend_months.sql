-- uses: pieces
SELECT username, year, month, category, coalesce(sum(amount), 0) AS spend
FROM pieces
WHERE date IS NOT NULL AND category <> 'Income'
GROUP BY username, year, month, category
