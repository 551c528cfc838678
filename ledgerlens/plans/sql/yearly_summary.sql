-- uses: typed_ledger
WITH monthly AS (
  SELECT username, year, month, sum(amount) AS total FROM typed_ledger WHERE date IS NOT NULL GROUP BY ALL
), years AS (
  SELECT DISTINCT username, year FROM typed_ledger WHERE date IS NOT NULL
), padded AS (
  SELECT y.username, y.year, CAST(m.month AS INTEGER) AS month,
         CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total_amount
  FROM years y CROSS JOIN range(1, 13) AS m(month)
  LEFT JOIN monthly t ON t.username = y.username AND t.year = y.year AND t.month = m.month
), digits AS (
  SELECT *, round_even(total_amount, 0) AS r, CAST(CAST(abs(round_even(total_amount, 0)) AS BIGINT) AS VARCHAR) AS s
  FROM padded
)
SELECT username, year, month, strftime(make_date(2000, month, 1), '%B') AS month_name, total_amount,
       '₹' || CASE WHEN r < 0 THEN '-' ELSE '' END ||
       CASE WHEN length(s) <= 3 THEN s
            ELSE reverse(rtrim(regexp_replace(reverse(left(s, length(s) - 3)), '([0-9]{2})', '\1,', 'g'), ',')) || ',' || right(s, 3)
       END AS total_label
FROM digits
