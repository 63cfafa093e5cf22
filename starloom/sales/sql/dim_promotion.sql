SELECT row_number() OVER (
    ORDER BY specialofferid, productid, description, discountpct, startdate, enddate, category,
        type, minqty, maxqty
) AS promotion_key, *
FROM (
    SELECT DISTINCT o.specialofferid, o.description, o.discountpct, o.startdate, o.enddate,
        p.productid, o.category, o.type, o.minqty, o.maxqty
    FROM saleslookup o
    LEFT JOIN specialofferproduct p ON p.specialofferid = o.specialofferid
    WHERE o.source_table = 'specialoffer'
)
