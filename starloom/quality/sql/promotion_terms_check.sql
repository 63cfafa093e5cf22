SELECT salesorderdetailid, specialofferid, productid, promotion_key IS NULL AS not_covered,
    coalesce(orderdate::DATE < startdate OR orderdate::DATE > enddate, false) AS outside_dates,
    coalesce(orderqty < minqty OR orderqty > maxqty, false) AS outside_quantity,
    coalesce(unitpricediscount <> discountpct, false) AS other_discount
FROM priced_lines
JOIN salesorderheader USING (salesorderid)
LEFT JOIN (
    SELECT DISTINCT ON (specialofferid, productid) * FROM dim_promotion ORDER BY promotion_key
) USING (specialofferid, productid)
WHERE not_covered OR outside_dates OR outside_quantity OR other_discount
