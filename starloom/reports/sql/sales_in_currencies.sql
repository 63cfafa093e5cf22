WITH rated AS (
    SELECT orderdate, totaldue, c.currencycode, (
        SELECT averagerate FROM saleslookup r
        WHERE source_table = 'currencyrate' AND r.tocurrencycode = c.currencycode
            AND averagerate IS NOT NULL AND currencyratedate <= orderdate
        ORDER BY currencyratedate DESC, currencyrateid DESC NULLS LAST, averagerate DESC
        LIMIT 1
    ) AS rate
    FROM salesorderheader
    CROSS JOIN (
        SELECT DISTINCT currencycode FROM saleslookup
        WHERE source_table = 'currency' AND currencycode IS NOT NULL
    ) c
)
SELECT strftime(orderdate, '%Y%m')::INT AS month, currencycode, count(*) AS orders,
    count(*) - count(rate) AS unrated_orders, sum(totaldue * rate)::DOUBLE AS converted_total
FROM rated
GROUP BY ALL
