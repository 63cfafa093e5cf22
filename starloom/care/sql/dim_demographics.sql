SELECT row_number() OVER (ORDER BY numero_identificacion) AS key_dim_demo, numero_identificacion,
    fecha_nacimiento, left(sexo, 1) AS sexo,
    CASE WHEN born <= DATE '2025-01-15'
        THEN 2025 - year(born) - (strftime(born, '%m%d') > '0115')::INT END::INT AS edad,
    estado_civil, tipo_discapacidad, tipo_usuario, nivel_escolaridad, estracto, proviene_otra_eps,
    salario_base, municipio, departamento, empresa, id_ips
FROM latest_records
WHERE tipo_usuario IS NOT NULL
