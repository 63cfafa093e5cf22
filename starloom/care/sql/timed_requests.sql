SELECT *,
    CASE WHEN hora_atencion BETWEEN 0 AND 86399
        THEN fecha_atencion::DATE + to_seconds(hora_atencion) END AS fecha_hora_atencion,
    CASE WHEN hora_solicitud BETWEEN 0 AND 86399
        THEN fecha_solicitud::DATE + to_seconds(hora_solicitud) END AS fecha_hora_solicitud,
    date_diff('second', fecha_hora_solicitud, fecha_hora_atencion) AS wait,
    CASE WHEN wait >= 0 THEN wait END AS valid_wait
FROM (SELECT DISTINCT * FROM atencion)
