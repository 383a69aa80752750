-- Every order line once, with whatever is known of its order and product.
SELECT order_item_id, order_item_order_id AS order_id, order_date, order_status, order_customer_id AS customer_id,
       customer_city, customer_state, order_item_product_id AS product_id, product_name, category_name, department_name,
       order_item_quantity AS quantity, order_item_subtotal AS subtotal, strftime(timezone('UTC', order_date), '%Y-%m') AS order_month
FROM (SELECT DISTINCT * FROM order_items) LEFT JOIN shop_orders ON order_item_order_id = order_id
LEFT JOIN customers ON order_customer_id = customer_id LEFT JOIN products ON order_item_product_id = product_id
LEFT JOIN categories ON product_category_id = category_id LEFT JOIN departments ON category_department_id = department_id
