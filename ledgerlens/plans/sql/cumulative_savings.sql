-- uses: savings_trend
SELECT username, month_start, savings,
       CAST(sum(savings) OVER (PARTITION BY username ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative
FROM savings_trend
