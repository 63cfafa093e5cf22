WITH yearly AS (
    SELECT orderdatekey // 10000 AS year, employeekey, firstname, lastname,
        count(DISTINCT f.salesorderid) AS orders, count(DISTINCT reseller_key) AS stores,
        sum(revenue) AS revenue
    FROM fact_reseller_sales f
    JOIN dim_employee USING (employee_key)
    JOIN priced_lines USING (salesorderdetailid)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY revenue DESC))::INT AS place,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year), 0)::DOUBLE AS share
FROM yearly
