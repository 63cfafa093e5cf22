SELECT orderdate::DATE AS order_day, territoryid, onlineorderflag, count(*) AS orders,
    count(*) - count(shipdate) AS unshipped, sum(freight) AS freight, sum(taxamt) AS taxamt,
    sum(totaldue) AS totaldue
FROM salesorderheader
GROUP BY ALL
