SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS spend_score
FROM (SELECT *, count(*) OVER () AS n FROM customer_activity)
