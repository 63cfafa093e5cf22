SELECT *, round(orderqty * unitprice * (1 - unitpricediscount), 6)::DECIMAL(38, 6) AS revenue
FROM (SELECT DISTINCT * FROM salesorderdetail)
