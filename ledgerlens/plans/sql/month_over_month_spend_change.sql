-- uses: spending_trend
SELECT t.username, t.month_start, t.spend,
       CAST(coalesce(p.spend, 0) AS DECIMAL(18,2)) AS prev_spend,
       CAST(t.spend - coalesce(p.spend, 0) AS DECIMAL(18,2)) AS change,
       CASE WHEN coalesce(p.spend, 0) <> 0 THEN CAST(t.spend - p.spend AS DOUBLE) / CAST(p.spend AS DOUBLE) END AS change_ratio
FROM spending_trend t
LEFT JOIN spending_trend p ON p.username = t.username AND p.month_start = CAST(t.month_start - INTERVAL 1 MONTH AS DATE)
