-- uses: overview
SELECT username, year, category,
       count(*) AS months,
       count(*) FILTER (WHERE status = 'Exceeding Budget') AS months_exceeding,
       count(*) FILTER (WHERE budget = 0) AS months_unset,
       CAST(sum(spent) AS BIGINT) AS spent,
       CAST(sum(CAST(trunc(budget) AS BIGINT)) AS BIGINT) AS budget
FROM overview
GROUP BY username, year, category
