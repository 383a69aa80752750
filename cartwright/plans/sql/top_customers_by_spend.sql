-- The ten customers with the largest spend; ties by smaller id.
SELECT c.customer_id, c.customer_fname, c.customer_lname,
       CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend
FROM order_items i
JOIN shop_orders o ON i.order_item_order_id = o.order_id
JOIN customers c ON o.order_customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_fname, c.customer_lname
ORDER BY spend DESC NULLS LAST, c.customer_id
LIMIT 10
