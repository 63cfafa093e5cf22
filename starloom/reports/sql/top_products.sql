SELECT channel, territoryid, year, (row_number() OVER market)::INT AS place, productid, name,
    units, revenue
FROM (
    SELECT channel, territoryid, year(orderdate)::INT AS year, productid,
        sum(orderqty)::BIGINT AS units, sum(revenue) AS revenue
    FROM sold_lines
    GROUP BY ALL
)
LEFT JOIN product USING (productid)
WINDOW market AS (PARTITION BY channel, territoryid, year ORDER BY revenue DESC, productid)
QUALIFY place <= 10
