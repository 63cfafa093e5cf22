SELECT row_number() OVER (
    ORDER BY codigo_formula, key_dim_demo, key_dim_medicamentos, key_dim_persona, key_dim_medico,
        key_dim_fecha
) AS key_hecho_entrega,
    codigo_formula, key_dim_demo, key_dim_medicamentos, key_dim_persona, key_dim_medico,
    key_dim_fecha, precio
FROM handed_out h
LEFT JOIN dim_demographics d ON d.numero_identificacion = h.id_usuario
LEFT JOIN dim_person p ON p.numero_identificacion = h.id_usuario
LEFT JOIN first_doctors ON cedula = h.id_medico
LEFT JOIN first_medicines m ON m.codigo = h.codigo
LEFT JOIN dim_calendar ON date = h.fecha_entrega
