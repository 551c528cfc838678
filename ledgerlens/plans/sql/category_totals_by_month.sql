-- uses: backfilled, resolved
WITH pieces AS (
  SELECT p.username, p.year, p.month, p.date, p.amount, coalesce(r.category, 'Uncategorized') AS category
  FROM (
    SELECT t.*, lower(regexp_replace(u.piece, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS tag
    FROM backfilled t,
         unnest(CASE WHEN t.tags IS NULL THEN [NULL::VARCHAR] ELSE string_split(t.tags, ',') END) AS u(piece)
  ) AS p LEFT JOIN resolved r ON p.tag = r.tag_key
), totals AS (
  SELECT username, year, month, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
  FROM pieces WHERE date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN sum(total) OVER w <> 0 THEN CAST(total AS DOUBLE) / CAST(sum(total) OVER w AS DOUBLE) END AS share
FROM totals
WINDOW w AS (PARTITION BY username, year, month)
