SELECT row_number() OVER (ORDER BY id_servicio_pos, descripcion, costo) AS key_dim_servicio, *,
    DATE '2025-01-15' AS saved
FROM (
    SELECT DISTINCT id_servicio_pos, descripcion, costo
    FROM catalogo_salud
    WHERE source_table = 'servicio'
)
