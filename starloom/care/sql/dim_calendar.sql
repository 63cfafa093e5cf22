SELECT row_number() OVER (ORDER BY date) AS key_dim_fecha, date, year(date)::INT AS year,
    month(date)::INT AS month, day(date)::INT AS day, (isodow(date) - 1)::INT AS weekday,
    quarter(date)::INT AS quarter, dayofyear(date)::INT AS day_of_year,
    day(date)::INT AS day_of_month, monthname(date) AS month_str, dayname(date) AS day_str,
    strftime(date, '%Y-%m-%d') AS date_str,
    EXISTS (FROM catalogo_salud WHERE source_table = 'festivo' AND fecha = date) AS is_holiday,
    (
        SELECT min(nombre) FROM catalogo_salud WHERE source_table = 'festivo' AND fecha = date
    ) AS holiday,
    DATE '2025-01-15' AS saved, isodow(date) >= 6 AS weekend
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) days(date)
