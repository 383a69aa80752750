-- Revenue per department along lines -> products -> categories -> departments (all inner).
SELECT d.department_id, d.department_name,
       CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM order_items i
JOIN products p ON i.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
GROUP BY d.department_id, d.department_name
