SELECT row_number() OVER (
    ORDER BY numero_identificacion, diagnostico, fecha_diagnostico
) AS key_dim_diag, *
FROM (
    SELECT DISTINCT id_usuario AS numero_identificacion, diagnostico,
        fecha_atencion::DATE AS fecha_diagnostico
    FROM atencion
    WHERE id_usuario IS NOT NULL AND diagnostico IS NOT NULL
)
