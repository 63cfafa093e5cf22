WITH ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS through,
        sum(revenue) OVER (PARTITION BY channel) AS total
    FROM (SELECT channel, customerid, sum(revenue) AS revenue FROM sold_lines GROUP BY ALL)
    WHERE revenue > 0
    WINDOW best_first AS (PARTITION BY channel ORDER BY revenue DESC, customerid)
)
SELECT channel, customerid, revenue, place, through::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (through - revenue) * 100 < total * 80 THEN 'A'
        WHEN (through - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
