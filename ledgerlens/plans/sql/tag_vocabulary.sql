SELECT tag, min(rule_seq) AS first_seq FROM tag_rules WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
