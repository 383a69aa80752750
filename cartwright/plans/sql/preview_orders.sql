-- The twenty orders with the smallest ids.
SELECT * FROM shop_orders ORDER BY order_id LIMIT 20
