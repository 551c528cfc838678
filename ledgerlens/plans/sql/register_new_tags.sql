-- uses: resolved
WITH pieces AS (
  SELECT a.submitted_at, a.assignment_id, u.ord,
         regexp_replace(u.piece, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS tag
  FROM tag_assignments a, unnest(string_split(a.new_tags, ',')) WITH ORDINALITY AS u(piece, ord)
  WHERE a.new_tags IS NOT NULL
), unknown AS (
  SELECT * FROM pieces WHERE tag <> '' AND lower(tag) NOT IN (SELECT tag_key FROM resolved)
), firsts AS (
  SELECT lower(tag) AS key, arg_min(tag, (epoch_us(submitted_at), assignment_id, ord)) AS tag,
         min((epoch_us(submitted_at), assignment_id, ord)) AS first_seen
  FROM unknown GROUP BY lower(tag)
)
SELECT CAST((SELECT coalesce(max(rule_seq), 0) FROM tag_rules) + row_number() OVER (ORDER BY first_seen, key) AS BIGINT) AS rule_seq,
       tag, 'Uncategorized' AS category
FROM firsts
