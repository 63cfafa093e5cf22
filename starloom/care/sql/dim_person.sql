SELECT row_number() OVER (ORDER BY numero_identificacion) AS key_dim_persona, tipo_documento,
    numero_identificacion, nombre, born::TIMESTAMP AS fecha_nacimiento, sexo, estado_civil,
    tipo_discapacidad, tipo_usuario, grupo_familiar, DATE '2025-01-15' AS saved
FROM latest_records
