SELECT salesorderid, productid, * EXCLUDE (salesorderid, productid)
FROM salesorderdetail
QUALIFY row_number() OVER (
    PARTITION BY salesorderid, productid ORDER BY modifieddate, salesorderdetailid
) = 1
