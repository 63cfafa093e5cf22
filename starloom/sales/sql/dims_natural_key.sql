WITH per_key(table_name, matched_on, n) AS (
    SELECT 'dimcustomer', customerid, count(*) FROM dim_customer GROUP BY ALL
    UNION ALL SELECT 'dimreseller', storeid, count(*) FROM dim_reseller GROUP BY ALL
    UNION ALL SELECT 'dimemployee', employeekey, count(*) FROM employee_stays GROUP BY ALL
    UNION ALL SELECT 'dimproduct', productid, count(*) FROM dim_product GROUP BY ALL
    UNION ALL SELECT 'dimpromotion', productid, count(*) FROM dim_promotion GROUP BY ALL
    UNION ALL SELECT 'dimsalesterritory', territoryid, count(*) FROM dim_territory GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS natural_keys,
    coalesce(max(n), 0) AS max_rows_per_key
FROM unnest([
    'dimcustomer', 'dimreseller', 'dimemployee', 'dimproduct', 'dimpromotion', 'dimsalesterritory'
]) names(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY ALL
