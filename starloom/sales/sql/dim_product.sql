SELECT row_number() OVER (
    ORDER BY productid, productsubcategoryname, productcategoryid, productcategoryname
) AS product_key, *
FROM (
    SELECT DISTINCT p.productid, p.name, p.color, p.size, p.productsubcategoryid,
        s.name AS productsubcategoryname, s.productcategoryid, c.name AS productcategoryname,
        p.listprice
    FROM product p
    LEFT JOIN saleslookup s
        ON s.source_table = 'subcategory' AND s.productsubcategoryid = p.productsubcategoryid
    LEFT JOIN saleslookup c
        ON c.source_table = 'category' AND c.productcategoryid = s.productcategoryid
)
