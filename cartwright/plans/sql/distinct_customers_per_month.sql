-- Distinct ordering customer ids per UTC month.
SELECT strftime(timezone('UTC', order_date), '%Y-%m') AS month,
       CAST(COUNT(DISTINCT order_customer_id) AS BIGINT) AS customers
FROM shop_orders GROUP BY 1
