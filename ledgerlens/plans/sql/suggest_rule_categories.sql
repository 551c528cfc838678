-- uses: pieces
WITH keywords AS (
  SELECT DISTINCT tag, username, account_name FROM pieces
  WHERE account_name IS NOT NULL AND category = 'Uncategorized' AND tag <> ''
), accounts AS (
  SELECT tag, count(*) AS accounts FROM keywords GROUP BY tag
), votes AS (
  SELECT k.tag, p.category, count(*) AS votes
  FROM keywords k JOIN pieces p ON p.username = k.username AND p.account_name = k.account_name
  WHERE p.category <> 'Uncategorized' GROUP BY k.tag, p.category
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY votes DESC, category) AS place,
         votes / sum(votes) OVER (PARTITION BY tag) AS share
  FROM votes
)
SELECT r.tag, r.category AS suggested_category, a.accounts, r.votes, CAST(r.share AS DOUBLE) AS share
FROM ranked r JOIN accounts a ON a.tag = r.tag WHERE r.place = 1
