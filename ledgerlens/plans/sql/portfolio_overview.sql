-- uses: pieces
SELECT username, income, spend, income - spend AS savings,
       '₹' || CASE WHEN income < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(income)::DOUBLE) AS income_label,
       '₹' || CASE WHEN spend < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(spend)::DOUBLE) AS spend_label,
       '₹' || CASE WHEN income - spend < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(income - spend)::DOUBLE) AS savings_label
FROM (
  SELECT username,
         CAST(coalesce(sum(amount) FILTER (WHERE category = 'Income'), 0) AS DECIMAL(18,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE category <> 'Income'), 0) AS DECIMAL(18,2)) AS spend
  FROM pieces GROUP BY username
) AS t
