SELECT row_number() OVER (
    ORDER BY territoryid, name, countryregioncode, "group"
) AS territory_key, *
FROM (
    SELECT DISTINCT territoryid, name, countryregioncode, groupname AS "group"
    FROM saleslookup
    WHERE source_table = 'salesterritory'
)
