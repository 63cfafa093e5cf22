SELECT DISTINCT c.customerid, p.firstname, p.lastname, a.addressline1, a.city, a.stateprovinceid,
    s.countryregioncode, s.territoryid
FROM salescustomer c
LEFT JOIN businessentity p ON p.source_table = 'person' AND p.businessentityid = c.personid
LEFT JOIN businessentityaddress l ON l.businessentityid = c.personid
LEFT JOIN address a ON a.addressid = l.addressid
LEFT JOIN saleslookup s
    ON s.source_table = 'stateprovince' AND s.stateprovinceid = a.stateprovinceid
WHERE c.storeid IS NULL
