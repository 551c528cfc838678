-- uses: typed_ledger
SELECT username, year, total_amount,
       '₹' || CASE WHEN total_amount < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(total_amount)::DOUBLE) AS label,
       year = max(year) OVER (PARTITION BY username) AS latest
FROM (
  SELECT username, year, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount
  FROM typed_ledger WHERE date IS NOT NULL GROUP BY username, year
) AS t
