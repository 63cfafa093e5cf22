SELECT h.* EXCLUDE (modifieddate), c.storeid,
    CASE WHEN onlineorderflag THEN 'internet' ELSE 'reseller' END AS channel,
    strftime(orderdate, '%Y%m%d')::INT AS orderdatekey,
    strftime(duedate, '%Y%m%d')::INT AS duedatekey,
    strftime(shipdate, '%Y%m%d')::INT AS shipdatekey
FROM salesorderheader h
LEFT JOIN salescustomer c ON c.customerid = h.customerid
WHERE onlineorderflag OR (NOT onlineorderflag AND c.storeid IS NOT NULL)
