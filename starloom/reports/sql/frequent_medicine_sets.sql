WITH RECURSIVE contents AS (
    SELECT DISTINCT codigo_servicio, codigo
    FROM (SELECT codigo_servicio, unnest(entregas, recursive := true) FROM atencion)
    WHERE codigo IS NOT NULL
), subsets(codigo_servicio, codes) AS (
    SELECT codigo_servicio, [codigo] FROM contents
    UNION ALL SELECT codigo_servicio, list_append(codes, codigo)
    FROM subsets JOIN contents USING (codigo_servicio)
    WHERE codigo > codes[-1] AND len(codes) < 4
), total AS (
    SELECT count(DISTINCT codigo_servicio) AS n FROM contents
)
SELECT array_to_string(codes, ',') AS medicines, len(codes)::INT AS set_size,
    count(*) AS prescriptions, count(*) / n AS support
FROM subsets, total
GROUP BY codes, n
HAVING count(*) >= 3 AND count(*) * 500 >= n
