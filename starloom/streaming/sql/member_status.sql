SELECT numero_identificacion, id_registro, actualizado, id_ips, tipo_usuario, fecha_retiro,
    member_since, records
FROM latest_records
JOIN (
    SELECT numero_identificacion, min(actualizado) AS member_since, count(*) AS records
    FROM afiliado
    GROUP BY ALL
) USING (numero_identificacion)
