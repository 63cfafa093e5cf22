WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'salesorderdetail', 'salesorderid', salesorderid::VARCHAR
    FROM salesorderdetail ANTI JOIN salesorderheader USING (salesorderid)
    UNION ALL SELECT 'salesorderdetail', 'productid', productid::VARCHAR
    FROM salesorderdetail ANTI JOIN product USING (productid)
    UNION ALL SELECT 'salesorderheader', 'customerid', customerid::VARCHAR
    FROM salesorderheader ANTI JOIN salescustomer USING (customerid)
    UNION ALL SELECT 'businessentityaddress', 'addressid', addressid::VARCHAR
    FROM businessentityaddress ANTI JOIN address USING (addressid)
    UNION ALL SELECT 'atencion', 'id_usuario', id_usuario
    FROM atencion ANTI JOIN afiliado ON numero_identificacion = id_usuario
    UNION ALL SELECT 'atencion', 'id_medico', id_medico
    FROM atencion ANTI JOIN catalogo_salud ON source_table = 'medico' AND cedula = id_medico
    UNION ALL SELECT 'atencion', 'servicio_pos', servicio_pos::VARCHAR
    FROM atencion
    ANTI JOIN catalogo_salud ON source_table = 'servicio' AND id_servicio_pos = servicio_pos
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
