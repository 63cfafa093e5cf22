SELECT o.salesorderid, l.productid, o.storeid, e.employeekey AS businessentityid, o.territoryid,
    orderqty, unitprice, unitpricediscount, freight, taxamt, totaldue,
    orderdatekey, duedatekey, shipdatekey
FROM salesorderdetail l
JOIN channel_orders o ON o.salesorderid = l.salesorderid AND channel = 'reseller'
LEFT JOIN saleslookup s
    ON s.source_table = 'salesperson' AND s.territoryid IS NOT DISTINCT FROM o.territoryid
LEFT JOIN employee_stays e ON e.employeekey = s.businessentityid
LEFT JOIN dim_reseller r ON r.storeid = o.storeid
LEFT JOIN dim_product p ON p.productid = l.productid
LEFT JOIN dim_promotion m ON m.productid = l.productid
LEFT JOIN dim_territory t ON t.territoryid = o.territoryid
