WITH cells(column_name, key_value) AS (
    SELECT 'productid', productid FROM salesorderdetail
    UNION ALL SELECT 'specialofferid', specialofferid FROM salesorderdetail
    UNION ALL SELECT 'customerid', customerid FROM salesorderheader
)
SELECT column_name, key_value, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS table_rows
FROM cells
GROUP BY column_name, key_value
QUALIFY estimated_rows * 200 >= table_rows
