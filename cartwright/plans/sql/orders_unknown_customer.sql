-- Orders whose customer id is set but unknown.
SELECT o.* FROM shop_orders o
WHERE o.order_customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.order_customer_id)
