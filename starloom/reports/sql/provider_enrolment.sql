WITH months AS (
    SELECT month, row_number() OVER (ORDER BY month) AS step
    FROM (
        SELECT strftime(unnest(generate_series(
            date_trunc('month', min(actualizado)), max(actualizado), INTERVAL 1 MONTH
        )), '%Y%m')::INT AS month
        FROM afiliado
    )
), rolls AS (
    SELECT step, numero_identificacion, id_ips
    FROM months
    JOIN afiliado ON strftime(actualizado, '%Y%m')::INT <= month
    WHERE numero_identificacion IS NOT NULL
    QUALIFY fecha_retiro IS NULL AND row_number() OVER (
        PARTITION BY step, numero_identificacion ORDER BY actualizado DESC, id_registro DESC
    ) = 1
), compared AS (
    SELECT step, numero_identificacion, id_ips, bool_or(is_now) AS now, bool_or(NOT is_now) AS was
    FROM (
        SELECT *, true AS is_now FROM rolls
        UNION ALL
        SELECT * REPLACE (step + 1 AS step), false FROM rolls
    )
    GROUP BY ALL
), series AS (
    SELECT id_ips, step, month
    FROM (SELECT id_ips, min(step) AS opened FROM rolls GROUP BY ALL) JOIN months ON step >= opened
)
SELECT s.id_ips, month, count(*) FILTER (NOT was) AS gained, count(*) FILTER (NOT now) AS lost,
    count(*) FILTER (now) AS members
FROM series s
LEFT JOIN compared c ON c.step = s.step AND c.id_ips IS NOT DISTINCT FROM s.id_ips
GROUP BY ALL
