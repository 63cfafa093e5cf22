SELECT o.salesorderid, l.productid, o.customerid, o.territoryid, orderqty, unitprice,
    unitpricediscount, freight, taxamt, totaldue, orderdatekey, duedatekey, shipdatekey
FROM salesorderdetail l
JOIN channel_orders o ON o.salesorderid = l.salesorderid AND channel = 'internet'
LEFT JOIN dim_product p ON p.productid = l.productid
LEFT JOIN dim_customer c ON c.customerid = o.customerid
LEFT JOIN dim_promotion m ON m.productid = l.productid
LEFT JOIN dim_territory t ON t.territoryid = o.territoryid
