WITH totals AS (
    SELECT order_item_order_id AS order_id, sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS total FROM order_items GROUP BY 1
), customers AS (
    SELECT order_customer_id AS customer_id, max(order_date) AS last_order, count(*) AS orders, coalesce(sum(total), 0)::DECIMAL(18,2) AS spend
    FROM shop_orders LEFT JOIN totals USING (order_id) WHERE order_customer_id IS NOT NULL GROUP BY 1
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
