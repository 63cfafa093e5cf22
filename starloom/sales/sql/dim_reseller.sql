SELECT row_number() OVER (ORDER BY customerid, name) AS reseller_key, *
FROM (
    SELECT DISTINCT c.customerid, c.storeid, s.name, c.personid AS businessentityid
    FROM salescustomer c
    LEFT JOIN businessentity s ON s.source_table = 'store' AND s.businessentityid = c.storeid
    WHERE c.storeid IS NOT NULL
)
