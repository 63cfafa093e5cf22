SELECT key_dim_persona AS key_hecho_retiros, fecha_retiro IS NOT NULL AS retirado, cambio_a_eps,
    key_dim_persona, key_dim_demo, key_dim_fecha
FROM latest_records
JOIN dim_person USING (numero_identificacion)
LEFT JOIN dim_demographics USING (numero_identificacion)
LEFT JOIN dim_calendar ON date = fecha_retiro
