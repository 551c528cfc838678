-- uses: located
SELECT upload_id, row_no, username, file_name, c0, c1, c2, c3, c4, c5, c6, date, status, reason, amount, direction,
       CASE WHEN status = 'accepted'
            THEN sum(CASE WHEN status = 'accepted' THEN 1 ELSE 0 END)
                   OVER (PARTITION BY upload_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1
       END AS rn
FROM (
  SELECT *,
         CASE WHEN date IS NOT NULL AND (debit IS NOT NULL OR credit IS NOT NULL) THEN 'accepted' ELSE 'rejected' END AS status,
         CASE WHEN date IS NOT NULL AND (debit IS NOT NULL OR credit IS NOT NULL) THEN NULL
              WHEN date IS NULL THEN 'bad_date' ELSE 'no_amount' END AS reason,
         CAST(trunc(coalesce(debit, credit)) AS DECIMAL(18,2)) AS amount,
         CASE WHEN debit IS NOT NULL THEN 'Expense' ELSE 'Income' END AS direction
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match(c0, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND substr(c0, 1, 4) <> '0000'
                  THEN TRY_CAST(substr(c0, 1, 10) AS DATE)
                WHEN regexp_full_match(c0, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
                  THEN TRY_CAST(try_strptime(c0, '%d %b %Y') AS DATE)
                WHEN regexp_full_match(c0, '[0-9]{1,9}') AND CAST(c0 AS BIGINT) <= 2958465
                  THEN CAST(DATE '1899-12-30' + CAST(c0 AS INTEGER) AS DATE)
           END AS date,
           CASE WHEN regexp_full_match(d4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(d4 AS DECIMAL(18,2)) END AS debit,
           CASE WHEN regexp_full_match(d5, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(d5 AS DECIMAL(18,2)) END AS credit
    FROM (
      SELECT *,
             regexp_replace(replace(c4, ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS d4,
             regexp_replace(replace(c5, ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS d5
      FROM located
      WHERE row_no > header_row
    ) AS n
  ) AS p
) AS c
UNION ALL
SELECT upload_id, NULL, min(username), min(file_name), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, 'rejected', 'no_header', NULL, NULL, NULL
FROM stmt_cells
GROUP BY upload_id
HAVING count(*) FILTER (WHERE contains(lower(c0), 'txn date') AND NOT (
  coalesce(regexp_full_match(c0, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c1, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c2, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c3, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c4, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c5, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true) AND
  coalesce(regexp_full_match(c6, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*'), true))) = 0
