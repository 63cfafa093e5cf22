SELECT * EXCLUDE (channel, reseller_key, employee_key) FROM keyed_lines WHERE channel = 'internet'
