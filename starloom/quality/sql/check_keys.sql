WITH rules(table_name, column_names) AS (
    VALUES ('salesorderheader', 'salesorderid'), ('salesorderdetail', 'salesorderdetailid'),
        ('specialofferproduct', 'specialofferid,productid'),
        ('businessentityaddress', 'businessentityid,addressid'),
        ('atencion', 'codigo_servicio'), ('afiliado', 'numero_identificacion')
), keys(table_name, key_text) AS (
    SELECT 'salesorderheader', salesorderid::VARCHAR FROM salesorderheader
    UNION ALL SELECT 'salesorderdetail', salesorderdetailid::VARCHAR FROM salesorderdetail
    UNION ALL SELECT 'atencion', codigo_servicio FROM atencion
    UNION ALL SELECT 'afiliado', numero_identificacion FROM afiliado
    UNION ALL SELECT 'specialofferproduct', specialofferid || ',' || productid
    FROM specialofferproduct
    UNION ALL SELECT 'businessentityaddress', businessentityid || ',' || addressid
    FROM businessentityaddress
), report AS (
    SELECT table_name, 'primary_key' AS constraint_type, column_names,
        coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (key_text IS NULL), 0)::BIGINT AS null_rows,
        count(key_text) FILTER (n > 1) AS repeated_keys,
        coalesce(sum(n - 1) FILTER (key_text IS NOT NULL), 0)::BIGINT AS surplus_rows
    FROM rules
    LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (table_name)
    GROUP BY table_name, column_names
    UNION ALL
    SELECT 'afiliado', 'not_null', 'tipo_usuario', count(*), count(*) - count(tipo_usuario), 0, 0
    FROM afiliado
)
SELECT *, null_rows = 0 AND surplus_rows = 0 AS passed FROM report
