WITH seen AS (
    SELECT *, fecha_atencion::DATE AS visit_day
    FROM timed_requests
    WHERE id_usuario IS NOT NULL AND fecha_atencion IS NOT NULL
), marked AS (
    SELECT *, visit_day - lag(visit_day) OVER (PARTITION BY id_usuario ORDER BY visit_day) AS gap
    FROM seen
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30) OVER in_time AS episode
    FROM marked
    WINDOW in_time AS (PARTITION BY id_usuario ORDER BY visit_day)
)
SELECT id_usuario, episode::INT AS episode, min(visit_day) AS first_day, max(visit_day) AS last_day,
    count(*) AS visits, count(DISTINCT id_medico) AS doctors,
    coalesce(sum(costo), 0)::BIGINT AS cost
FROM numbered
LEFT JOIN first_services ON id_servicio_pos = servicio_pos
GROUP BY ALL
