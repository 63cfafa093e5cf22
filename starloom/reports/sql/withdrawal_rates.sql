SELECT departamento, estracto, tipo_usuario, count(*) AS members, count(fecha_retiro) AS withdrawn,
    count(fecha_retiro) / count(*) AS withdrawal_rate,
    first(cambio_a_eps ORDER BY gained DESC, cambio_a_eps)
        FILTER (fecha_retiro IS NOT NULL AND cambio_a_eps IS NOT NULL) AS top_insurer
FROM (
    SELECT *, count(fecha_retiro) OVER (
        PARTITION BY departamento, estracto, tipo_usuario, cambio_a_eps
    ) AS gained
    FROM latest_records
)
GROUP BY ALL
