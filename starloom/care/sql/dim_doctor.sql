SELECT row_number() OVER (
    ORDER BY cedula, nombre, especialidad, subespecialidad, licencia, direccion_consultorio, id_ips
) AS key_dim_medico, *, DATE '2025-01-15' AS saved
FROM (
    SELECT DISTINCT cedula, nombre, especialidad, subespecialidad, licencia, direccion_consultorio,
        id_ips
    FROM catalogo_salud
    WHERE source_table = 'medico'
)
