SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY year), 0) AS share
FROM (
    SELECT year(fecha_entrega)::INT AS year, codigo, count(*) AS deliveries,
        count(DISTINCT id_usuario) AS patients, sum(precio) AS spend
    FROM handed_out
    LEFT JOIN first_medicines USING (codigo)
    GROUP BY ALL
)
