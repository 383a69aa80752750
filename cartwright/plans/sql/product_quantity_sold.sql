-- Units sold per product id.
SELECT order_item_product_id AS product_id, CAST(SUM(order_item_quantity) AS BIGINT) AS quantity
FROM order_items WHERE order_item_product_id IS NOT NULL GROUP BY 1
