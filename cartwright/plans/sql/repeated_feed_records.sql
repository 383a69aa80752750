-- Feed records delivered more than once.
SELECT order_id, order_date, order_customer_id, order_status, received_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM order_details
GROUP BY order_id, order_date, order_customer_id, order_status, received_at
HAVING COUNT(*) >= 2
