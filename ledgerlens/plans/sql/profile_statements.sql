-- uses: located
SELECT upload_id, row_no, username, c0 AS txn_date, c1 AS value_date, c2 AS description, c3 AS ref_no,
       c4 AS debit, c5 AS credit, c6 AS balance,
       CASE WHEN regexp_matches(c2, '/([A-Za-z\s]+?)/')
            THEN regexp_replace(regexp_extract(c2, '/([A-Za-z\s]+?)/', 1), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')
            ELSE 'Unknown' END AS name
FROM located
WHERE row_no > header_row
