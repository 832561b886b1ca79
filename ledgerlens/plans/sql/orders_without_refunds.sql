-- Raw rows of orders with no exactly-'returned' row.
SELECT * FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE status = 'returned')
