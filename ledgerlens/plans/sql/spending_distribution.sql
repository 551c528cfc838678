-- uses: pieces
SELECT username, category, spend,
       CASE WHEN sum(spend) OVER (PARTITION BY username) <> 0
            THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY username) AS DOUBLE) END AS share
FROM (
  SELECT username, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS spend
  FROM pieces WHERE category <> 'Income' GROUP BY ALL
) AS t
