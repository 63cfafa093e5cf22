SELECT role, date, strftime(date, '%Y%m%d')::INT AS datekey, year(date)::INT AS year,
    month(date)::INT AS month, day(date)::INT AS day, quarter(date)::INT AS quarter,
    (isodow(date) >= 6)::INT AS is_weekend
FROM (
    SELECT 'order' AS role, orderdate AS date FROM salesorderheader
    UNION SELECT 'due', duedate FROM salesorderheader
    UNION SELECT 'ship', shipdate FROM salesorderheader
)
WHERE date IS NOT NULL
