WITH counts AS (
    SELECT 'dimension' AS kind, table_name, row_count FROM load_dimensions
    UNION ALL SELECT 'fact', 'fact_internet_sales', count(*) FROM fact_internet_sales
    UNION ALL SELECT 'fact', 'fact_reseller_sales', count(*) FROM fact_reseller_sales
)
SELECT * FROM counts
UNION ALL SELECT kind, 'all', sum(row_count)::BIGINT FROM counts GROUP BY kind
UNION ALL SELECT 'all', 'all', sum(row_count)::BIGINT FROM counts
