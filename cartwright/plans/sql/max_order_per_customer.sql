-- Each customer id's largest order total.
WITH totals AS (
  SELECT o.order_id, o.order_customer_id,
         SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS total
  FROM order_items i JOIN shop_orders o ON i.order_item_order_id = o.order_id
  GROUP BY o.order_id, o.order_customer_id
)
SELECT order_customer_id, CAST(MAX(total) AS DECIMAL(18,2)) AS max_order_total
FROM totals WHERE order_customer_id IS NOT NULL GROUP BY order_customer_id
