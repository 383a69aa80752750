-- Orders per status value as stored.
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS count FROM shop_orders GROUP BY order_status
