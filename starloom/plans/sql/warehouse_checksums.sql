WITH keys(table_name, row_count, key_sum) AS (
    SELECT 'dimdate', count(*), sum(datekey) FROM dim_date
    UNION ALL SELECT 'dimcustomer', count(*), sum(customer_key) FROM dim_customer
    UNION ALL SELECT 'dimreseller', count(*), sum(reseller_key) FROM dim_reseller
    UNION ALL SELECT 'dimemployee', count(*), sum(employee_key) FROM dim_employee
    UNION ALL SELECT 'dimproduct', count(*), sum(product_key) FROM dim_product
    UNION ALL SELECT 'dimpromotion', count(*), sum(promotion_key) FROM dim_promotion
    UNION ALL SELECT 'dimsalesterritory', count(*), sum(territory_key) FROM dim_territory
    UNION ALL SELECT 'fact_internet_sales', count(*), sum(list_sum([product_key, customer_key,
        territory_key, promotion_key, orderdatekey, duedatekey, shipdatekey]))
    FROM fact_internet_sales
    UNION ALL SELECT 'fact_reseller_sales', count(*), sum(list_sum([product_key, reseller_key,
        employee_key, territory_key, promotion_key, orderdatekey, duedatekey, shipdatekey]))
    FROM fact_reseller_sales
)
SELECT table_name, row_count, coalesce(key_sum, 0)::DECIMAL(38, 0) AS key_sum FROM keys
