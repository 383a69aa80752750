WITH lines AS (
    SELECT strftime(order_date::TIMESTAMP, '%Y-%m') AS order_month, department_id, customer_state, order_item_order_id,
           CAST(order_item_subtotal AS DECIMAL(18,2)) AS subtotal
    FROM order_items
    LEFT JOIN shop_orders ON order_id = order_item_order_id LEFT JOIN customers ON customer_id = order_customer_id
    LEFT JOIN products ON product_id = order_item_product_id LEFT JOIN categories ON category_id = product_category_id
    LEFT JOIN departments ON department_id = category_department_id
)
SELECT concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(department_id) = 0 THEN 'department_id' END,
                 CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END) AS grouped_by,
       order_month, department_id, customer_state, sum(subtotal)::DECIMAL(18,2) AS revenue, count(DISTINCT order_item_order_id) AS orders
FROM lines GROUP BY CUBE (order_month, department_id, customer_state)
