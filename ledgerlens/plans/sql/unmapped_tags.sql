-- uses: pieces, resolved
SELECT tag, count(*) AS lines, count(DISTINCT username) AS users,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM pieces
WHERE tag IS NOT NULL AND tag <> '' AND tag NOT IN (SELECT tag_key FROM resolved)
GROUP BY tag
