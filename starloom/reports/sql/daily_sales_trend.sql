WITH days AS (
    SELECT unnest(generate_series(min(orderdate)::DATE, max(orderdate)::DATE, INTERVAL 1 DAY))::DATE
        AS order_day
    FROM sold_lines
), daily AS (
    SELECT s.channel, s.territoryid, order_day, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT DISTINCT channel, territoryid FROM sold_lines) s
    CROSS JOIN days
    LEFT JOIN sold_lines l ON l.channel = s.channel AND l.orderdate::DATE = order_day
        AND l.territoryid IS NOT DISTINCT FROM s.territoryid
    GROUP BY ALL
)
SELECT *, (avg(revenue) OVER (in_time ROWS 27 PRECEDING))::DOUBLE AS average_28d,
    sum(revenue) OVER in_time AS running_revenue
FROM daily
WINDOW in_time AS (PARTITION BY channel, territoryid ORDER BY order_day)
