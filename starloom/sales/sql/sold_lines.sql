SELECT * FROM priced_lines JOIN channel_orders USING (salesorderid)
