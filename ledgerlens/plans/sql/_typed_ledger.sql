SELECT line_id, username,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       d AS date,
       nullif(account_name, '') AS account_name,
       nullif(description, '') AS description,
       CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(a AS DECIMAL(18,2)) END AS amount,
       nullif(direction, '') AS direction,
       nullif(entry_category, '') AS entry_category,
       nullif(payment_method, '') AS payment_method,
       nullif(tags, '') AS tags
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND substr(date, 1, 4) <> '0000'
              THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d,
         regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS a
  FROM ledger_lines
) AS raw
