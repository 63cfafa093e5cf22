SELECT codigo_servicio, id_usuario, fecha_hora_solicitud AS requested_at, id_registro, id_ips,
    municipio, estracto
FROM timed_requests
LEFT JOIN afiliado ON numero_identificacion = id_usuario AND actualizado <= fecha_hora_solicitud
QUALIFY row_number() OVER (
    PARTITION BY codigo_servicio ORDER BY actualizado DESC, id_registro DESC
) = 1
