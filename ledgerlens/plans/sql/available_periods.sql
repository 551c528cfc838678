-- uses: typed_ledger
SELECT username, year, month, strftime(make_date(2000, month, 1), '%B') AS month_name,
       year = max(year) OVER (PARTITION BY username) AS default_year
FROM (SELECT DISTINCT username, year, month FROM typed_ledger WHERE date IS NOT NULL) AS p
