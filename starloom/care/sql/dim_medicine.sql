SELECT row_number() OVER (
    ORDER BY codigo, nombre, forma, presentacion, laboratorio, precio, tipo
) AS key_dim_medicamentos, *
FROM (
    SELECT DISTINCT codigo, nombre, forma, presentacion, laboratorio, precio, tipo
    FROM catalogo_salud
    WHERE source_table = 'medicamento'
)
