-- Line ids occurring more than once.
SELECT order_item_id, CAST(COUNT(*) AS BIGINT) AS copies FROM order_items
GROUP BY order_item_id HAVING COUNT(*) >= 2
