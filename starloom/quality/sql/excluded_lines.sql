SELECT * EXCLUDE (revenue) FROM line_outcomes WHERE outcome NOT IN ('internet', 'reseller')
