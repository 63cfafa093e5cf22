SELECT year(fecha_atencion)::INT AS year, codigo, count(*) AS prescribed,
    count(fecha_entrega) AS delivered, count(fecha_entrega) / count(*) AS fill_rate,
    avg(fecha_entrega - fecha_atencion::DATE) FILTER (fecha_entrega >= fecha_atencion::DATE)
        AS mean_days
FROM (SELECT fecha_atencion, unnest(entregas, recursive := true) FROM timed_requests)
WHERE codigo IS NOT NULL
GROUP BY ALL
