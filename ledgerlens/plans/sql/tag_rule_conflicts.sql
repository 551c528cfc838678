WITH named AS (
  SELECT lower(tag) AS tag_key, rule_seq, coalesce(category, 'Uncategorized') AS category
  FROM tag_rules WHERE tag IS NOT NULL AND tag <> ''
), per_cat AS (
  SELECT tag_key, category, min(rule_seq) AS first_seq FROM named GROUP BY tag_key, category
), ordered AS (
  SELECT tag_key, list(category ORDER BY first_seq) AS categories FROM per_cat GROUP BY tag_key
)
SELECT n.tag_key, count(*) AS rules, any_value(o.categories) AS categories,
       arg_max(n.category, n.rule_seq) AS winner
FROM named n JOIN ordered o ON o.tag_key = n.tag_key
GROUP BY n.tag_key
HAVING count(DISTINCT n.category) >= 2
