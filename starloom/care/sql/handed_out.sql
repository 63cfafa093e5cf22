SELECT *
FROM (SELECT *, unnest(entregas, recursive := true) FROM (SELECT DISTINCT * FROM atencion))
WHERE fecha_entrega IS NOT NULL
