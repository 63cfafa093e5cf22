SELECT row_number() OVER (ORDER BY codigo_servicio) AS key_trans_servicio, codigo_servicio,
    id_usuario, id_medico, fecha_solicitud, hora_solicitud, fecha_atencion, hora_atencion,
    servicio_pos, fecha_hora_atencion, fecha_hora_solicitud, DATE '2025-01-15' AS saved
FROM timed_requests
