SELECT c.personid AS businessentityid, a.city, s.countryregioncode, n.name AS countryname,
    s.territoryid
FROM salescustomer c
LEFT JOIN businessentity p ON p.source_table = 'person' AND p.businessentityid = c.personid
LEFT JOIN businessentityaddress l ON l.businessentityid = c.personid
LEFT JOIN address a ON a.addressid = l.addressid
LEFT JOIN saleslookup s
    ON s.source_table = 'stateprovince' AND s.stateprovinceid = a.stateprovinceid
LEFT JOIN saleslookup n
    ON n.source_table = 'countryregion' AND n.countryregioncode = s.countryregioncode
