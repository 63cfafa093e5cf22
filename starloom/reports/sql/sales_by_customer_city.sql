SELECT countryregioncode, stateprovinceid, city, count(DISTINCT customerid) AS customers,
    count(DISTINCT salesorderid) AS orders, sum(revenue) AS revenue,
    count(DISTINCT salesorderid) FILTER (l.territoryid <> c.territoryid) AS away_orders
FROM sold_lines l
LEFT JOIN (
    SELECT DISTINCT ON (customerid) * FROM dim_customer ORDER BY customer_key
) c USING (customerid)
WHERE channel = 'internet'
GROUP BY ALL
