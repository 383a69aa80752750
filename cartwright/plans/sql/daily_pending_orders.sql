-- PENDING_PAYMENT orders per UTC day of March 2014, the day as Unix seconds of its midnight.
SELECT CAST(epoch(CAST(CAST(timezone('UTC', order_date) AS DATE) AS TIMESTAMP)) AS BIGINT) AS order_date,
       CAST(COUNT(*) AS BIGINT) AS count
FROM shop_orders
WHERE order_status = 'PENDING_PAYMENT'
  AND order_date >= TIMESTAMPTZ '2014-03-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2014-04-01 00:00:00+00'
GROUP BY 1
