SELECT grouping(channel, territoryid, year)::INT AS rolled_up, channel, territoryid, year,
    count(*) AS orders, sum(freight) AS freight, sum(taxamt) AS taxamt, sum(totaldue) AS totaldue
FROM (
    SELECT DISTINCT salesorderid, channel, territoryid, year(orderdate)::INT AS year,
        freight, taxamt, totaldue
    FROM sold_lines
)
GROUP BY CUBE (channel, territoryid, year)
HAVING count(*) > 0
