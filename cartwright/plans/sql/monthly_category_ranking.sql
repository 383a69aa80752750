-- Categories by revenue in each month, with their rank in the calendar month before.
WITH per_category AS (
  SELECT strftime(timezone('UTC', order_date), '%Y-%m') AS month, category_id, category_name,
         CAST(sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
  FROM order_items JOIN shop_orders ON order_item_order_id = order_id
  JOIN products ON order_item_product_id = product_id JOIN categories ON product_category_id = category_id
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM per_category
)
SELECT now.*, before.rank AS previous_rank
FROM ranked now LEFT JOIN ranked before ON now.category_id = before.category_id
  AND strptime(now.month, '%Y-%m') = strptime(before.month, '%Y-%m') + INTERVAL 1 MONTH
