WITH totals AS (
    SELECT channel, p.specialofferid, count(*) AS lines, count(DISTINCT l.productid) AS products,
        sum(orderqty)::BIGINT AS units, sum(orderqty * unitprice)::DECIMAL(38, 6) AS gross,
        sum(revenue) AS revenue
    FROM sold_lines l
    LEFT JOIN (SELECT DISTINCT specialofferid, productid FROM dim_promotion) p
        ON p.specialofferid = l.specialofferid AND p.productid = l.productid
    GROUP BY ALL
)
SELECT *, gross - revenue AS discount, discount::DOUBLE / nullif(gross, 0)::DOUBLE AS discount_rate
FROM totals
