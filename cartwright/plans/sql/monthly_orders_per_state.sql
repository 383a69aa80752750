-- Orders of known customers per UTC month and customer state.
SELECT strftime(timezone('UTC', o.order_date), '%Y-%m') AS month, c.customer_state,
       CAST(COUNT(*) AS BIGINT) AS count
FROM shop_orders o JOIN customers c ON o.order_customer_id = c.customer_id
GROUP BY 1, 2
