-- uses: typed_ledger
SELECT username, year, month, account_name, count(*) AS untagged_lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM typed_ledger
WHERE date IS NOT NULL AND tags IS NULL AND account_name IS NOT NULL
GROUP BY ALL
