WITH headers AS (
    SELECT * FROM salesorderversion
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY versionid DESC) = 1
), totals AS (
    SELECT salesorderid, count(*) AS lines, sum(orderqty)::BIGINT AS units, sum(revenue) AS revenue
    FROM priced_lines GROUP BY ALL
), sold AS (
    SELECT h.*, c.storeid, (
        SELECT min(businessentityid) FROM saleslookup s
        WHERE source_table = 'salesperson' AND s.territoryid IS NOT DISTINCT FROM h.territoryid
    ) AS seller
    FROM headers h
    LEFT JOIN salescustomer c USING (customerid)
    WHERE status <> 'cancelled' AND (onlineorderflag OR NOT onlineorderflag AND storeid IS NOT NULL)
)
SELECT salesorderid, CASE WHEN onlineorderflag THEN 'internet' ELSE 'reseller' END AS channel,
    (
        SELECT min(customer_key) FROM dim_customer d
        WHERE o.onlineorderflag AND d.customerid = o.customerid
    ) AS customer_key,
    (
        SELECT min(reseller_key) FROM dim_reseller d
        WHERE NOT o.onlineorderflag AND d.storeid = o.storeid
    ) AS reseller_key,
    (
        SELECT min(employee_key) FROM dim_employee d
        WHERE NOT o.onlineorderflag AND d.employeekey = o.seller
    ) AS employee_key,
    (
        SELECT min(territory_key) FROM dim_territory d WHERE d.territoryid = o.territoryid
    ) AS territory_key,
    lines, units, revenue, freight, taxamt, totaldue,
    strftime(orderdate, '%Y%m%d')::INT AS orderdatekey,
    strftime(duedate, '%Y%m%d')::INT AS duedatekey,
    strftime(shipdate, '%Y%m%d')::INT AS shipdatekey, versionid
FROM sold o
JOIN totals USING (salesorderid)
