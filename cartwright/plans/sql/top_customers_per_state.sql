-- Customers at the top three distinct spends of their state.
WITH spend AS (
  SELECT c.customer_state, c.customer_id,
         CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend
  FROM order_items i
  JOIN shop_orders o ON i.order_item_order_id = o.order_id
  JOIN customers c ON o.order_customer_id = c.customer_id
  GROUP BY c.customer_state, c.customer_id
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY customer_state ORDER BY spend DESC NULLS LAST) AS INTEGER) AS rank
  FROM spend
)
SELECT customer_state, customer_id, spend, rank FROM ranked WHERE rank <= 3
