WITH placed AS (
    SELECT *, date_trunc('month', min(orderdate) OVER (PARTITION BY customerid)) AS joined
    FROM salesorderheader
    WHERE onlineorderflag
), sizes AS (
    SELECT joined, count(DISTINCT customerid) AS cohort_size FROM placed GROUP BY ALL
)
SELECT strftime(joined, '%Y%m')::INT AS cohort,
    date_diff('month', joined, orderdate)::INT AS months_later,
    count(DISTINCT customerid) AS active_customers, cohort_size,
    count(DISTINCT customerid) / cohort_size AS retention, sum(totaldue) AS totaldue
FROM placed
JOIN sizes USING (joined)
GROUP BY cohort, months_later, cohort_size
