SELECT *
FROM typed_records
WHERE numero_identificacion IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY numero_identificacion ORDER BY actualizado DESC, id_registro DESC
) = 1
