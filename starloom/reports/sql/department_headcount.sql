WITH stays AS (
    SELECT businessentityid, departmentid, date_trunc('month', startdate) AS began,
        date_trunc('month', enddate) AS ended
    FROM businessentity
    WHERE source_table = 'emp_history' AND startdate <= coalesce(enddate, 'infinity')
), months AS (
    SELECT unnest(
        generate_series(min(began), greatest(max(began), max(ended)), INTERVAL 1 MONTH)
    ) AS opening
    FROM stays
)
SELECT departmentid, strftime(opening, '%Y%m')::INT AS month,
    count(DISTINCT businessentityid) AS employees,
    count(DISTINCT businessentityid) FILTER (began = opening) AS joined,
    count(DISTINCT businessentityid) FILTER (ended = opening) AS departed
FROM stays
JOIN months ON opening BETWEEN began AND coalesce(ended, 'infinity')
GROUP BY ALL
