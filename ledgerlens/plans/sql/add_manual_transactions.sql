-- uses: validated
SELECT entry_id, username, status, reject_reason, date, account_name, description, amount, direction,
       entry_category, payment_method, tags
FROM validated
