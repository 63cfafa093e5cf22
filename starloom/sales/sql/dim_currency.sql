SELECT c.currencycode, c.name, c.modifieddate AS modifieddate_x, r.currencyrateid,
    r.currencyratedate, r.averagerate, r.modifieddate AS modifieddate_y
FROM saleslookup c
LEFT JOIN saleslookup r ON r.source_table = 'currencyrate' AND r.tocurrencycode = c.currencycode
WHERE c.source_table = 'currency'
