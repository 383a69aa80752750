-- The ten known products with the largest revenue; ties by smaller id.
SELECT p.product_id, CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM order_items i JOIN products p ON i.order_item_product_id = p.product_id
GROUP BY p.product_id
ORDER BY revenue DESC NULLS LAST, p.product_id
LIMIT 10
