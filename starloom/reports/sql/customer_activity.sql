SELECT customerid, (max(max(orderdate::DATE)) OVER () - max(orderdate::DATE))::INT AS recency_days,
    count(*) AS orders, sum(totaldue) AS spend
FROM salesorderheader
WHERE onlineorderflag
GROUP BY customerid
