SELECT row_number() OVER (ORDER BY carriertrackingnumber, productid, unitprice) AS row_key, *
FROM (SELECT DISTINCT carriertrackingnumber, productid, unitprice FROM salesorderdetail)
