WITH RECURSIVE entities AS (
    SELECT customerid, unnest([personid, storeid]) AS businessentityid FROM salescustomer
), ties AS (
    SELECT customerid, 'entity ' || businessentityid AS tie FROM entities
    UNION SELECT customerid, 'address ' || addressid
    FROM entities JOIN businessentityaddress USING (businessentityid)
), neighbours AS (
    SELECT DISTINCT a.customerid AS here, b.customerid AS there
    FROM ties a JOIN ties b USING (tie)
), reached(customerid, origin) AS (
    SELECT customerid, customerid FROM salescustomer
    UNION SELECT there, origin FROM reached JOIN neighbours ON here = customerid AND there > origin
)
SELECT *, count(*) OVER (PARTITION BY household_id) AS household_size
FROM (SELECT customerid, min(origin) AS household_id FROM reached GROUP BY ALL)
