-- Distinct customers per product id.
SELECT i.order_item_product_id AS product_id, CAST(COUNT(DISTINCT o.order_customer_id) AS BIGINT) AS buyers
FROM order_items i JOIN shop_orders o ON i.order_item_order_id = o.order_id
WHERE i.order_item_product_id IS NOT NULL
GROUP BY 1
