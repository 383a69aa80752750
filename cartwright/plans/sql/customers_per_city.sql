-- Customers per city value as stored.
SELECT customer_city, CAST(COUNT(*) AS BIGINT) AS count FROM customers GROUP BY customer_city
