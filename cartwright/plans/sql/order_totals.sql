-- Each order with lines, its line count and exact total.
SELECT o.order_id, o.order_date, o.order_customer_id, o.order_status,
       CAST(COUNT(*) AS BIGINT) AS item_count,
       CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM order_items i JOIN shop_orders o ON i.order_item_order_id = o.order_id
GROUP BY o.order_id, o.order_date, o.order_customer_id, o.order_status
