-- Customers who never ordered.
SELECT c.customer_id, c.customer_fname, c.customer_lname, c.customer_city FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_customer_id = c.customer_id)
