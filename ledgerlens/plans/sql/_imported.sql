-- uses: classified
SELECT c.upload_id, c.row_no, c.username, c.c2 AS description,
       CASE WHEN c.c2 IS NULL THEN 'Unknown'
            WHEN contains(upper(c.c2), 'DEBIT CARD') THEN 'Debit Card'
            WHEN contains(upper(c.c2), 'CREDIT CARD') THEN 'Credit Card'
            WHEN len(string_split(c.c2, '/')) >= 4 THEN regexp_replace(string_split(c.c2, '/')[4], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')
            ELSE 'Unknown' END AS account_name
FROM classified c
WHERE c.status = 'accepted'
