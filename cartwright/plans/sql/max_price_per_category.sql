-- Highest product price per category, null category its own group.
SELECT product_category_id, CAST(MAX(product_price) AS DECIMAL(18,2)) AS max_price
FROM products GROUP BY product_category_id
