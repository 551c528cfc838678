-- uses: validated
SELECT username, reject_reason, count(*) AS entries,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM validated
WHERE status = 'rejected'
GROUP BY username, reject_reason
