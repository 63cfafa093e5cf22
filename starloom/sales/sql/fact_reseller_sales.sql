SELECT * EXCLUDE (channel, customer_key) FROM keyed_lines WHERE channel = 'reseller'
