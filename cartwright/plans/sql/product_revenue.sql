-- Revenue of every known product with at least one line.
SELECT p.product_id, CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM order_items i JOIN products p ON i.order_item_product_id = p.product_id
GROUP BY p.product_id
