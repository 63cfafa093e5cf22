WITH delays AS (
    SELECT salesorderdetailid, strftime(orderdate, '%Y%m')::INT AS month,
        l.modifieddate::DATE - orderdate::DATE AS delay, l.modifieddate < h.modifieddate AS early,
        date_trunc('month', l.modifieddate) > orderdate AS late
    FROM priced_lines l
    JOIN salesorderheader h USING (salesorderid)
)
SELECT month, count(*) AS lines, count(*) FILTER (early) AS before_header,
    count(*) FILTER (late) AS after_month_end,
    list_sort(list(delay))[(count(*) * 99 + 99) // 100]::INT AS p99_days,
    max(delay)::INT AS max_days
FROM delays
GROUP BY ALL
