-- uses: typed_ledger, resolved
SELECT p.line_id, p.piece_no, p.username, p.year, p.month, p.date, p.amount, p.account_name,
       p.tag, coalesce(r.category, 'Uncategorized') AS category
FROM (
  SELECT t.*, CAST(u.ord - 1 AS INTEGER) AS piece_no,
         lower(regexp_replace(u.piece, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS tag
  FROM typed_ledger t,
       unnest(CASE WHEN t.tags IS NULL THEN [NULL::VARCHAR] ELSE string_split(t.tags, ',') END)
         WITH ORDINALITY AS u(piece, ord)
) AS p
LEFT JOIN resolved r ON p.tag = r.tag_key
