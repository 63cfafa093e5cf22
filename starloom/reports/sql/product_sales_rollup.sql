SELECT
    CASE grouping(productcategoryid, productsubcategoryid, productid)
        WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'all'
    END AS level,
    productcategoryid, productsubcategoryid, productid, count(*) AS lines,
    count(DISTINCT salesorderid) AS orders, sum(orderqty)::BIGINT AS units, sum(revenue) AS revenue
FROM sold_lines
LEFT JOIN (SELECT DISTINCT ON (productid) * FROM dim_product ORDER BY product_key) USING (productid)
GROUP BY ROLLUP (productcategoryid, productsubcategoryid, productid)
HAVING count(*) > 0
