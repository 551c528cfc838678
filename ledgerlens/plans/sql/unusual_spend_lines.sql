-- uses: pieces
WITH pairs AS (
  SELECT DISTINCT line_id, username, category, amount FROM pieces WHERE category <> 'Income' AND amount IS NOT NULL
), stats AS (
  SELECT username, category, avg(CAST(amount AS DOUBLE)) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS stddev
  FROM pairs GROUP BY username, category HAVING count(*) >= 10
)
SELECT p.line_id, p.username, p.category, p.amount, s.mean, s.stddev, (CAST(p.amount AS DOUBLE) - s.mean) / s.stddev AS z
FROM pairs p JOIN stats s ON s.username = p.username AND s.category = p.category
WHERE s.stddev > 0 AND CAST(p.amount AS DOUBLE) > s.mean + 3 * s.stddev
