SELECT lower(tag) AS tag_key,
       arg_max(coalesce(category, 'Uncategorized'), rule_seq) AS category,
       min(rule_seq) AS first_seq
FROM tag_rules
WHERE tag IS NOT NULL AND tag <> ''
GROUP BY lower(tag)
