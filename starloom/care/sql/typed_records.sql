SELECT *, CASE
    WHEN regexp_full_match(fecha_nacimiento, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
        AND TRY_CAST(fecha_nacimiento AS DATE) >= DATE '0001-01-01'
    THEN TRY_CAST(fecha_nacimiento AS DATE)
END AS born
FROM afiliado
