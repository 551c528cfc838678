-- uses: pieces
SELECT username, year, spend_rank, account_name, spend
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY username, year ORDER BY spend DESC, account_name) AS INTEGER) AS spend_rank
  FROM (
    SELECT username, year, account_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS spend
    FROM pieces WHERE date IS NOT NULL AND category <> 'Income' AND account_name IS NOT NULL GROUP BY ALL
  ) AS a
) AS r
WHERE spend_rank <= 5
