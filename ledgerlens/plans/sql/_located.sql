SELECT *, min(CASE WHEN contains(lower(c0), 'txn date') THEN row_no END) OVER (PARTITION BY upload_id) AS header_row
FROM stmt_cells
WHERE NOT (
  coalesce(regexp_full_match(c0, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c1, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c2, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c3, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c4, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c5, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c6, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true)
)
