WITH cells AS (
    SELECT 'salesorderheader' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM salesorderheader)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'salesorderdetail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM salesorderdetail)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'salescustomer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM salescustomer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM information_schema.columns
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
WHERE table_name IN ('salesorderheader', 'salesorderdetail', 'salescustomer', 'product')
GROUP BY ALL
