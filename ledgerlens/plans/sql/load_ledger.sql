-- uses: typed_ledger
SELECT line_id, username, year, month, date, account_name, description, amount, direction,
       entry_category, payment_method, tags
FROM typed_ledger
