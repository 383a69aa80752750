-- Orders per UTC month and status value.
SELECT strftime(timezone('UTC', order_date), '%Y-%m') AS month, order_status,
       CAST(COUNT(*) AS BIGINT) AS count
FROM shop_orders GROUP BY 1, 2
