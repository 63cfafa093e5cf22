SELECT k.salesorderid, channel,
    CASE WHEN channel = 'internet' THEN customer_key END AS customer_key,
    CASE WHEN channel = 'reseller' THEN reseller_key END AS reseller_key,
    CASE WHEN channel = 'reseller' THEN employee_key END AS employee_key,
    territory_key, count(*) AS lines, sum(k.orderqty)::BIGINT AS units, sum(revenue) AS revenue,
    freight, taxamt, totaldue, orderdatekey, duedatekey, shipdatekey
FROM keyed_lines k
JOIN priced_lines USING (salesorderdetailid)
GROUP BY ALL
