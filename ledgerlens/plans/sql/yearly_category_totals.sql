-- uses: pieces
SELECT username, year, category, total,
       '₹' || CASE WHEN total < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(total)::DOUBLE) AS label
FROM (
  SELECT username, year, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
  FROM pieces WHERE date IS NOT NULL GROUP BY ALL
) AS t
