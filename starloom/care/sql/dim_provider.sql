SELECT row_number() OVER (
    ORDER BY id_ips, tipo_ips, nombre, direccion, nivel, municipio, departamento
) AS key_dim_ips, *, DATE '2025-01-15' AS saved
FROM (
    SELECT DISTINCT id_ips, tipo_ips, nombre, direccion, nivel, municipio, departamento
    FROM catalogo_salud
    WHERE source_table = 'ips'
)
