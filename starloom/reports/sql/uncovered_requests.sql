WITH judged AS (
    SELECT codigo_servicio, id_usuario, fecha_solicitud::DATE AS request_day, servicio_pos,
        CASE WHEN fecha_solicitud::DATE = DATE '1970-01-01' THEN 'undated'
            WHEN id_registro IS NULL THEN 'no_record'
            WHEN fecha_retiro < fecha_solicitud::DATE THEN 'withdrawn' END AS reason
    FROM atencion
    LEFT JOIN afiliado
        ON numero_identificacion = id_usuario AND actualizado::DATE <= fecha_solicitud::DATE
    WHERE fecha_solicitud IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY codigo_servicio ORDER BY actualizado DESC, id_registro DESC
    ) = 1
)
SELECT codigo_servicio, id_usuario, request_day, reason, costo
FROM judged
LEFT JOIN first_services ON id_servicio_pos = servicio_pos
WHERE reason IS NOT NULL
