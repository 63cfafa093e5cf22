WITH parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract(estracto, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS band,
        TRY_CAST(regexp_extract(salario_base, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS pay,
        concat_ws(',',
            CASE WHEN band IS NULL AND trim(estracto, ' ') <> '' THEN 'estracto' END,
            CASE WHEN born IS NULL AND trim(fecha_nacimiento, ' ') <> ''
                THEN 'fecha_nacimiento' END,
            CASE WHEN numero_identificacion IS NULL THEN 'numero_identificacion' END,
            CASE WHEN pay IS NULL AND trim(salario_base, ' ') <> '' THEN 'salario_base' END,
            CASE WHEN tipo_usuario IS NULL THEN 'tipo_usuario' END
        ) AS failed
    FROM typed_records
)
SELECT id_registro, numero_identificacion, tipo_usuario, born AS fecha_nacimiento,
    band AS estracto, pay AS salario_base, nullif(failed, '') AS failed_columns
FROM parsed
