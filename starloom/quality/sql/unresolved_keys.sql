WITH cells AS (
    SELECT 'fact_internet_sales' AS table_name, column_name, orderdatekey, found
    FROM fact_internet_sales UNPIVOT INCLUDE NULLS (
        found FOR column_name IN (product_key, customer_key, territory_key, promotion_key)
    )
    UNION ALL SELECT 'fact_reseller_sales', column_name, orderdatekey, found
    FROM fact_reseller_sales UNPIVOT INCLUDE NULLS (
        found FOR column_name
        IN (product_key, reseller_key, employee_key, territory_key, promotion_key)
    )
)
SELECT table_name, column_name, orderdatekey // 100 AS month, count(*) AS fact_rows,
    count(*) - count(found) AS null_keys, (count(*) - count(found)) / count(*) AS null_share
FROM cells
GROUP BY ALL
