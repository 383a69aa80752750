WITH products AS (
    SELECT order_item_product_id AS product_id, coalesce(sum(CAST(order_item_subtotal AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS revenue
    FROM order_items WHERE order_item_product_id IS NOT NULL GROUP BY 1
), sums AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING) AS reached, sum(revenue) OVER () AS total,
           sum(revenue) OVER (PARTITION BY revenue) AS joint
    FROM products
)
SELECT product_id, revenue, reached::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN total = 0 THEN 'C' WHEN (reached - joint) * 100 < total * 80 THEN 'A' WHEN (reached - joint) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM sums
