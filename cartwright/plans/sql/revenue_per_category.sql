-- Revenue and line count per product category, over lines of known products.
SELECT p.product_category_id,
       CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS item_count
FROM order_items i JOIN products p ON i.order_item_product_id = p.product_id
GROUP BY p.product_category_id
