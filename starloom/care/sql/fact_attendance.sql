SELECT key_trans_servicio AS key_hecho_atencion, key_trans_servicio, key_dim_diag, key_dim_demo,
    seen.key_dim_fecha AS key_fecha_atencion, asked.key_dim_fecha AS key_fecha_solicitud,
    key_dim_persona, key_dim_medico,
    (SELECT min(key_dim_ips) FROM dim_provider i WHERE i.id_ips = m.id_ips) AS key_dim_ips,
    key_dim_servicio,
    trunc(wait / 86400)::BIGINT AS tiempo_espera_dias,
    TRY_CAST(trunc(wait / 60) AS INT) AS tiempo_espera_minutos,
    TRY_CAST(trunc(wait / 3600) AS INT) AS tiempo_espera_horas,
    TRY_CAST(wait AS INT) AS tiempo_espera_segundos,
    costo, t.saved
FROM timed_requests r
JOIN service_transactions t ON t.codigo_servicio = r.codigo_servicio
LEFT JOIN dim_diagnosis g ON g.numero_identificacion = r.id_usuario
    AND g.diagnostico = r.diagnostico AND g.fecha_diagnostico = r.fecha_atencion::DATE
LEFT JOIN dim_demographics d ON d.numero_identificacion = r.id_usuario
LEFT JOIN dim_person p ON p.numero_identificacion = r.id_usuario
LEFT JOIN dim_calendar seen ON seen.date = r.fecha_atencion::DATE
LEFT JOIN dim_calendar asked ON asked.date = r.fecha_solicitud::DATE
LEFT JOIN first_doctors m ON m.cedula = r.id_medico
LEFT JOIN first_services s ON s.id_servicio_pos = r.servicio_pos
