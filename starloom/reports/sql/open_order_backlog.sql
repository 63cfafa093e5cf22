WITH days AS (
    SELECT unnest(generate_series(min(orderdate)::DATE, max(orderdate)::DATE, INTERVAL 1 DAY))::DATE
        AS snapshot_day
    FROM salesorderheader
)
SELECT t.territoryid, snapshot_day, count(salesorderid) AS open_orders,
    coalesce(sum(totaldue), 0) AS open_value,
    count(*) FILTER (duedate::DATE < snapshot_day) AS overdue_orders
FROM (SELECT DISTINCT territoryid FROM salesorderheader) t
CROSS JOIN days
LEFT JOIN salesorderheader h ON h.territoryid IS NOT DISTINCT FROM t.territoryid
    AND orderdate::DATE <= snapshot_day AND coalesce(shipdate::DATE, 'infinity') > snapshot_day
GROUP BY ALL
