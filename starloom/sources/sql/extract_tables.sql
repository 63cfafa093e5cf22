WITH declared(schema_name, names) AS (
    VALUES
        ('sales', ['salesorderheader', 'salesorderdetail', 'customer', 'store', 'salesperson',
            'specialoffer', 'specialofferproduct', 'salesterritory', 'currency', 'currencyrate']),
        ('person', ['person', 'address', 'businessentityaddress', 'stateprovince',
            'countryregion']),
        ('production', ['product', 'subcategory', 'category']),
        ('humanresources', ['employee', 'emp_history', 'department'])
), found(owner) AS (
    SELECT 'salesorderheader' FROM salesorderheader
    UNION ALL SELECT 'salesorderdetail' FROM salesorderdetail
    UNION ALL SELECT 'customer' FROM salescustomer
    UNION ALL SELECT 'specialofferproduct' FROM specialofferproduct
    UNION ALL SELECT 'address' FROM address
    UNION ALL SELECT 'businessentityaddress' FROM businessentityaddress
    UNION ALL SELECT 'product' FROM product
    UNION ALL SELECT source_table FROM businessentity
    WHERE source_table IN ('person', 'store', 'employee', 'emp_history')
    UNION ALL SELECT source_table FROM saleslookup
    WHERE source_table IN ('salesperson', 'specialoffer', 'salesterritory', 'currency',
        'currencyrate', 'stateprovince', 'countryregion', 'subcategory', 'category', 'department')
)
SELECT schema_name, table_name, count(owner) AS row_count
FROM (SELECT schema_name, unnest(names) AS table_name FROM declared)
LEFT JOIN found ON owner = table_name
GROUP BY ALL
