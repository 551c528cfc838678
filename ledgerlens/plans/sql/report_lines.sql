-- uses: typed_ledger
SELECT line_id, username, 'Transaction Report for ' || username AS title,
       coalesce(strftime(date, '%Y-%m-%d'), '') AS date_text, account_name,
       coalesce(substr(description, 1, 55), '') AS description_text,
       coalesce(CAST(amount AS VARCHAR), '') AS amount_text, direction, payment_method
FROM typed_ledger
