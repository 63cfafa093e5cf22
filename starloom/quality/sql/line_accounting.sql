SELECT outcome, count(*) AS lines, sum(copies - 1)::BIGINT AS repeats,
    count(DISTINCT salesorderid) AS orders, sum(revenue) AS revenue
FROM line_outcomes
JOIN (
    SELECT salesorderdetailid, count(*) AS copies FROM salesorderdetail GROUP BY ALL
) USING (salesorderdetailid)
GROUP BY ALL
