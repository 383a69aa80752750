WITH lines AS (
    SELECT product_category_id AS category_id, order_date::TIMESTAMP::DATE AS day, CAST(order_item_subtotal AS DECIMAL(18,2)) AS subtotal
    FROM order_items JOIN shop_orders ON order_id = order_item_order_id JOIN products ON product_id = order_item_product_id
    WHERE product_category_id IS NOT NULL
), calendar AS (
    SELECT category_id, unnest(generate_series((SELECT min(day) FROM lines), (SELECT max(day) FROM lines), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT category_id FROM lines)
), filled AS (
    SELECT category_id, day, coalesce(sum(subtotal), 0)::DECIMAL(18,2) AS revenue
    FROM calendar LEFT JOIN lines USING (category_id, day) GROUP BY ALL
)
SELECT category_id, day, revenue, (sum(revenue) OVER week)::DOUBLE / count(*) OVER week AS average_7d
FROM filled WINDOW week AS (PARTITION BY category_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
