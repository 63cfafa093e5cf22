WITH credited AS (
    SELECT *, (
        SELECT min(businessentityid) FROM saleslookup s
        WHERE source_table = 'salesperson' AND s.territoryid IS NOT DISTINCT FROM l.territoryid
    ) AS seller
    FROM sold_lines l
)
SELECT channel, salesorderid, salesorderdetailid,
    (SELECT min(product_key) FROM dim_product d WHERE d.productid = l.productid) AS product_key,
    (
        SELECT min(customer_key) FROM dim_customer d WHERE d.customerid = l.customerid
    ) AS customer_key,
    (SELECT min(reseller_key) FROM dim_reseller d WHERE d.storeid = l.storeid) AS reseller_key,
    (SELECT min(employee_key) FROM dim_employee d WHERE d.employeekey = l.seller) AS employee_key,
    (
        SELECT min(territory_key) FROM dim_territory d WHERE d.territoryid = l.territoryid
    ) AS territory_key,
    (
        SELECT min(promotion_key) FROM dim_promotion d
        WHERE d.specialofferid = l.specialofferid AND d.productid = l.productid
    ) AS promotion_key,
    orderqty, unitprice, unitpricediscount, freight, taxamt, totaldue,
    orderdatekey, duedatekey, shipdatekey
FROM credited l
