SELECT territoryid, period, count(*) AS orders, count(DISTINCT customerid) AS customers
FROM (
    SELECT *, unnest([strftime(orderdate, '%Y-%m'), strftime(orderdate, '%Y'), 'all']) AS period
    FROM salesorderheader
)
GROUP BY ALL
