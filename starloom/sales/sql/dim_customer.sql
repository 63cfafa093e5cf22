SELECT row_number() OVER (
    ORDER BY customerid, firstname, lastname, addressline1, city, stateprovinceid,
        countryregioncode, territoryid
) AS customer_key, *
FROM customer_addresses
