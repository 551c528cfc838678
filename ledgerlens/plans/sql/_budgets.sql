SELECT username, year, month, category, arg_max_null(budget, line_no) AS budget
FROM (
  SELECT username,
         CAST(regexp_extract(file_path, '/([0-9]{4})_(January|February|March|April|May|June|July|August|September|October|November|December)_budget\.csv$', 1) AS INTEGER) AS year,
         CAST(list_position(['January','February','March','April','May','June','July','August','September','October','November','December'],
              regexp_extract(file_path, '/([0-9]{4})_(January|February|March|April|May|June|July|August|September|October|November|December)_budget\.csv$', 2)) AS INTEGER) AS month,
         category, line_no,
         CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(b AS DECIMAL(18,2)) END AS budget
  FROM (SELECT *, regexp_replace(budget, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS b
        FROM budget_lines) AS bl
  WHERE regexp_matches(file_path, '/([0-9]{4})_(January|February|March|April|May|June|July|August|September|October|November|December)_budget\.csv$')
) AS keyed
GROUP BY username, year, month, category
