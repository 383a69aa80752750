-- Revenue per UTC order day and product id.
SELECT CAST(timezone('UTC', o.order_date) AS DATE) AS order_date,
       i.order_item_product_id AS product_id,
       CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_item_order_id = o.order_id
GROUP BY 1, 2
ORDER BY 1, 3 DESC NULLS LAST
