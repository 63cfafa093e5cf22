SELECT salesorderid,
    CASE
        WHEN n IS NULL THEN 'no_lines'
        WHEN header_total IS NULL THEN 'no_header'
        WHEN abs(header_total - line_total) > 0.01 THEN 'mismatch'
    END AS problem,
    coalesce(n, 0) AS lines, line_total, header_total, header_total - line_total AS difference
FROM (
    SELECT salesorderid, (totaldue - taxamt - freight)::DECIMAL(38, 6) AS header_total
    FROM salesorderheader
)
FULL JOIN (
    SELECT salesorderid, count(*) AS n, sum(revenue) AS line_total FROM priced_lines GROUP BY ALL
) USING (salesorderid)
WHERE problem IS NOT NULL
