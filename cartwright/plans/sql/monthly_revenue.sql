-- Revenue and number of orders with lines per UTC month of the order date.
SELECT strftime(timezone('UTC', o.order_date), '%Y-%m') AS month,
       CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count
FROM order_items i JOIN shop_orders o ON i.order_item_order_id = o.order_id
GROUP BY 1
