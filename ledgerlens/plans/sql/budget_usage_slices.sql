-- uses: overview
SELECT username, year, month, category, 'Spent' AS slice, spent AS value FROM overview
UNION ALL
SELECT username, year, month, category, 'Remaining', greatest(remaining, 0) FROM overview
