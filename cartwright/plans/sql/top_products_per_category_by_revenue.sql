-- Products at the top three distinct revenues of their category.
WITH rev AS (
  SELECT p.product_category_id, p.product_id,
         CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
  FROM order_items i JOIN products p ON i.order_item_product_id = p.product_id
  GROUP BY p.product_category_id, p.product_id
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY product_category_id ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
  FROM rev
)
SELECT product_category_id, product_id, revenue, rank FROM ranked WHERE rank <= 3
