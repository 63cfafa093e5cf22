WITH monthly AS (
    SELECT year(orderdate)::INT AS year, month(orderdate)::INT AS month,
        count(DISTINCT salesorderid) FILTER (channel = 'internet') AS internet_orders,
        coalesce(sum(revenue) FILTER (channel = 'internet'), 0) AS internet_revenue,
        count(DISTINCT salesorderid) FILTER (channel = 'reseller') AS reseller_orders,
        coalesce(sum(revenue) FILTER (channel = 'reseller'), 0) AS reseller_revenue,
        sum(revenue) AS total
    FROM sold_lines
    GROUP BY ALL
)
SELECT m.* EXCLUDE (total),
    (SELECT sum(total) FROM monthly e WHERE e.year = m.year AND e.month <= m.month) AS ytd_revenue,
    m.total::DOUBLE / nullif(p.total, 0)::DOUBLE - 1 AS growth
FROM monthly m
LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
