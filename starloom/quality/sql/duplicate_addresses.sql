SELECT addressid, min(addressid) OVER same_place AS keep_addressid,
    count(*) OVER same_place AS copies
FROM address
WINDOW same_place AS (
    PARTITION BY stateprovinceid,
        trim(regexp_replace(lower(city), '[\s\p{Z}]+', ' ', 'g')),
        trim(regexp_replace(lower(addressline1), '[\s\p{Z}]+', ' ', 'g'))
)
QUALIFY copies > 1
