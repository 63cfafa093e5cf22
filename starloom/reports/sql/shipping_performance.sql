SELECT territoryid, year(orderdate)::INT AS year, quarter(orderdate)::INT AS quarter,
    count(*) AS orders, count(*) - count(shipdate) AS unshipped,
    count(*) FILTER (delay < 0) AS misdated,
    count(shipped_after) FILTER (shipdate::DATE > duedate::DATE) AS late,
    avg(shipped_after) AS mean_days,
    list_sort(list(shipped_after))[(count(shipped_after) * 95 + 99) // 100]::INT AS p95_days
FROM (
    SELECT *, shipdate::DATE - orderdate::DATE AS delay,
        CASE WHEN delay >= 0 THEN delay END AS shipped_after
    FROM salesorderheader
)
GROUP BY ALL
