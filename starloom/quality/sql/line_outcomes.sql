SELECT l.*, CASE
    WHEN h.salesorderid IS NULL THEN 'no_order'
    WHEN onlineorderflag IS NULL THEN 'no_channel'
    WHEN onlineorderflag THEN 'internet'
    WHEN c.customerid IS NULL THEN 'unknown_customer'
    WHEN storeid IS NULL THEN 'no_store'
    ELSE 'reseller'
END AS outcome
FROM priced_lines l
LEFT JOIN salesorderheader h ON h.salesorderid = l.salesorderid
LEFT JOIN salescustomer c ON c.customerid = h.customerid
