WITH effective AS (
    SELECT *, [id_ips, municipio, estracto, estado_civil] AS state
    FROM afiliado
    WHERE numero_identificacion IS NOT NULL
    QUALIFY id_registro = max(id_registro) OVER (PARTITION BY numero_identificacion, actualizado)
), starts AS (
    SELECT *
    FROM effective
    WINDOW in_time AS (PARTITION BY numero_identificacion ORDER BY actualizado)
    QUALIFY state IS DISTINCT FROM lag(state) OVER in_time
)
SELECT numero_identificacion, (row_number() OVER in_time)::INT AS version, id_ips, municipio,
    estracto, estado_civil, actualizado AS valid_from, lead(actualizado) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY numero_identificacion ORDER BY actualizado)
