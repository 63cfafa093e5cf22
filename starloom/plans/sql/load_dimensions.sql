SELECT 'dimdate' AS table_name, count(*) AS row_count, count(DISTINCT [datekey]) AS lookup_values
FROM dim_date
UNION ALL SELECT 'dimcustomer', count(*), count(DISTINCT [customerid]) FROM dim_customer
UNION ALL SELECT 'dimreseller', count(*), count(DISTINCT [storeid]) FROM dim_reseller
UNION ALL SELECT 'dimemployee', count(*), count(DISTINCT [employeekey]) FROM dim_employee
UNION ALL SELECT 'dimproduct', count(*), count(DISTINCT [productid]) FROM dim_product
UNION ALL SELECT 'dimsalesterritory', count(*), count(DISTINCT [territoryid]) FROM dim_territory
UNION ALL SELECT 'dimpromotion', count(*), count(DISTINCT [specialofferid, productid])
FROM dim_promotion
