WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY productid) AS n
    FROM (SELECT DISTINCT salesorderid, productid FROM sold_lines WHERE channel = 'internet')
), pairs AS (
    SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS baskets,
        a.n AS baskets_a, b.n AS baskets_b
    FROM contents a
    JOIN contents b ON a.salesorderid = b.salesorderid AND a.productid < b.productid
    GROUP BY ALL
)
SELECT *, baskets / baskets_a AS confidence,
    baskets * (SELECT count(DISTINCT salesorderid) FROM contents) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE baskets >= 3
